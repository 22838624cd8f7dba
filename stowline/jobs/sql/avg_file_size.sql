WITH asked AS (
  SELECT disk_id FROM disks
  UNION SELECT disk_id FROM read_requests WHERE kind = 'avg_file_size' AND disk_id IS NOT NULL)
SELECT disk_id, coalesce(avg(file_size), 0) AS avg_size
FROM asked LEFT JOIN placements USING (disk_id) LEFT JOIN data_files USING (file_id)
GROUP BY disk_id
