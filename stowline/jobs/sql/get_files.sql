SELECT seq, file_id, file_size IS NOT NULL AS found, file_type, file_size
FROM (SELECT DISTINCT seq, file_id FROM read_requests WHERE kind = 'get_file')
LEFT JOIN data_files USING (file_id)
