WITH calls AS (SELECT DISTINCT * FROM change_requests),
claims AS (
  SELECT 'data_files' AS table_name, seq, file_id FROM calls
  WHERE kind IN ('add_file', 'add_disk_and_file') AND file_id IS NOT NULL
  UNION ALL BY NAME SELECT 'disks' AS table_name, seq, disk_id FROM calls
  WHERE kind IN ('add_disk', 'add_disk_and_file') AND disk_id IS NOT NULL
  UNION ALL BY NAME SELECT 'rams' AS table_name, seq, ram_id FROM calls
  WHERE kind = 'add_ram' AND ram_id IS NOT NULL
  UNION ALL BY NAME SELECT 'placements' AS table_name, seq, file_id, disk_id FROM calls
  WHERE kind = 'place_file' AND file_id IS NOT NULL AND disk_id IS NOT NULL
  UNION ALL BY NAME SELECT 'attachments' AS table_name, seq, ram_id, disk_id FROM calls
  WHERE kind = 'attach_ram' AND ram_id IS NOT NULL AND disk_id IS NOT NULL
  UNION ALL BY NAME SELECT 'data_files' AS table_name, file_id FROM data_files
  UNION ALL BY NAME SELECT 'disks' AS table_name, disk_id FROM disks
  UNION ALL BY NAME SELECT 'rams' AS table_name, ram_id FROM rams
  UNION ALL BY NAME SELECT 'placements' AS table_name, * FROM placements
  UNION ALL BY NAME SELECT 'attachments' AS table_name, * FROM attachments)
SELECT table_name, file_id, disk_id, ram_id, bool_or(seq IS NULL) AS in_snapshot,
       count(seq) AS claim_count, min(seq) AS first_seq
FROM claims GROUP BY table_name, file_id, disk_id, ram_id
HAVING claim_count > 1 OR (claim_count = 1 AND in_snapshot)
