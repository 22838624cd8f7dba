WITH files AS (
  SELECT file_id, file_type, file_size, count(disk_id) AS copies
  FROM data_files LEFT JOIN placements USING (file_id) GROUP BY ALL)
SELECT file_type, copies, count(*) AS file_count, sum(file_size)::BIGINT AS logical_size,
       sum(file_size * copies)::BIGINT AS stored_size,
       count(*) / sum(count(*)) OVER (PARTITION BY file_type) AS share_of_type
FROM files GROUP BY file_type, copies
