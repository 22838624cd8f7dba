WITH calls AS (
  SELECT DISTINCT *, coalesce(file_id >= 1 AND file_size >= 0 AND file_type IS NOT NULL, false) AS valid
  FROM change_requests WHERE kind = 'add_file'),
decided AS (
  SELECT *, CASE WHEN NOT valid THEN 'BAD_PARAMS'
                 WHEN file_id IN (SELECT file_id FROM data_files)
                   OR seq > min(seq) OVER (PARTITION BY file_id, valid) THEN 'ALREADY_EXISTS'
                 ELSE 'OK' END AS status
  FROM calls),
kept AS (
  SELECT file_id, file_type, file_size FROM data_files
  UNION ALL SELECT file_id, file_type, file_size FROM decided WHERE status = 'OK')
SELECT seq, file_id, status, kept.file_type AS stored_type, kept.file_size AS stored_size
FROM decided LEFT JOIN kept USING (file_id)
