WITH sizes AS (SELECT disk_id, count(*) AS file_count FROM placements GROUP BY disk_id),
covers AS (
  SELECT a.disk_id, file_count, b.disk_id AS cover_id
  FROM placements a JOIN sizes USING (disk_id) JOIN placements b USING (file_id)
  WHERE a.disk_id <> b.disk_id GROUP BY a.disk_id, file_count, b.disk_id HAVING count(*) = file_count)
SELECT disk_id, file_count, count(*) AS cover_count, min(cover_id) AS lowest_cover_id
FROM covers GROUP BY ALL
