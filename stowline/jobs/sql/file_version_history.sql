WITH adds AS (
  SELECT file_id, file_type, file_size, NULL::BIGINT AS from_seq FROM data_files
  UNION SELECT file_id, file_type, file_size, seq FROM change_requests
        WHERE kind = 'add_file' AND file_id >= 1 AND file_size >= 0 AND file_type IS NOT NULL),
ended AS (
  SELECT *, (SELECT min(seq) FROM change_requests d
             WHERE kind = 'delete_file' AND d.file_id = a.file_id
               AND (from_seq IS NULL OR d.seq > from_seq)) AS to_seq
  FROM adds a),
versions AS (
  SELECT * FROM ended
  QUALIFY row_number() OVER (PARTITION BY file_id, to_seq ORDER BY from_seq NULLS FIRST) = 1)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY from_seq NULLS FIRST) AS version_no,
       file_type, file_size, from_seq, to_seq
FROM versions
