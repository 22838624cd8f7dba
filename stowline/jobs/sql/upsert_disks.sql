WITH winners AS (
  SELECT * FROM change_requests
  WHERE kind = 'add_disk' AND disk_id >= 1 AND speed >= 1 AND unit_cost >= 1 AND free_space >= 0
    AND company IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY disk_id ORDER BY seq DESC) = 1)
SELECT disk_id, coalesce(w.company, d.company) AS company, coalesce(w.speed, d.speed) AS speed,
       coalesce(w.free_space, d.free_space) AS free_space, coalesce(w.unit_cost, d.unit_cost) AS unit_cost,
       CASE WHEN d.speed IS NULL THEN 'inserted'
            WHEN w.company <> d.company OR w.speed <> d.speed OR w.free_space <> d.free_space
              OR w.unit_cost <> d.unit_cost THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       seq AS winning_seq
FROM disks d FULL JOIN winners w USING (disk_id)
