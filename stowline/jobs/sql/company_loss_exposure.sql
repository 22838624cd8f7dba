WITH holders AS (
  SELECT DISTINCT file_id, file_size, company
  FROM placements JOIN disks USING (disk_id) JOIN data_files USING (file_id)),
sole_holders AS (FROM holders QUALIFY count(*) OVER (PARTITION BY file_id) = 1),
sole_suppliers AS (
  SELECT min(r.company) AS company FROM disks d JOIN attachments USING (disk_id) JOIN rams r USING (ram_id)
  GROUP BY disk_id HAVING count(DISTINCT r.company) = 1 AND min(r.company) <> min(d.company))
SELECT company,
       (SELECT count(*) FROM disks WHERE company = c.company) AS disk_count,
       (SELECT count(*) FROM rams WHERE company = c.company) AS ram_count,
       (SELECT count(*) FROM holders WHERE company = c.company) AS files_touched,
       (SELECT count(*) FROM sole_holders WHERE company = c.company) AS files_lost,
       (SELECT coalesce(sum(file_size), 0)::BIGINT FROM sole_holders WHERE company = c.company) AS size_lost,
       (SELECT count(*) FROM sole_suppliers WHERE company = c.company) AS disks_left_without_ram
FROM (SELECT company FROM disks UNION SELECT company FROM rams) c
