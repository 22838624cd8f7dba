WITH adds AS (
  SELECT file_id, file_type, file_size, NULL::BIGINT AS added_seq FROM data_files
  UNION ALL SELECT file_id, file_type, file_size, seq FROM change_requests
            WHERE kind = 'add_file' AND file_id >= 1 AND file_size >= 0 AND file_type IS NOT NULL)
SELECT * FROM adds a
WHERE NOT EXISTS (FROM change_requests d
                  WHERE kind = 'delete_file' AND d.file_id = a.file_id
                    AND (added_seq IS NULL OR d.seq > added_seq))
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY added_seq NULLS FIRST) = 1
