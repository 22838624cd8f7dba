WITH asked AS (
  SELECT file_type FROM data_files
  UNION SELECT text_arg FROM read_requests WHERE kind = 'cost_by_type' AND text_arg IS NOT NULL)
SELECT file_type, coalesce(sum(unit_cost * file_size), 0)::BIGINT AS total_cost
FROM asked LEFT JOIN data_files USING (file_type)
LEFT JOIN placements USING (file_id) LEFT JOIN disks USING (disk_id)
GROUP BY file_type
