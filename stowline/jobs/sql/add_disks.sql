WITH calls AS (
  SELECT DISTINCT *, coalesce(disk_id >= 1 AND speed >= 1 AND unit_cost >= 1 AND free_space >= 0
                              AND company IS NOT NULL, false) AS valid
  FROM change_requests WHERE kind = 'add_disk'),
decided AS (
  SELECT *, CASE WHEN NOT valid THEN 'BAD_PARAMS'
                 WHEN disk_id IN (SELECT disk_id FROM disks)
                   OR seq > min(seq) OVER (PARTITION BY disk_id, valid) THEN 'ALREADY_EXISTS'
                 ELSE 'OK' END AS status
  FROM calls),
kept AS (
  SELECT disk_id, company, speed, free_space, unit_cost FROM disks
  UNION ALL SELECT disk_id, company, speed, free_space, unit_cost FROM decided WHERE status = 'OK')
SELECT seq, disk_id, status, kept.company AS stored_company, kept.speed AS stored_speed,
       kept.free_space AS stored_free_space, kept.unit_cost AS stored_unit_cost
FROM decided LEFT JOIN kept USING (disk_id)
