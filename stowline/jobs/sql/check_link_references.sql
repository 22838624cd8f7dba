WITH calls AS (SELECT DISTINCT * FROM change_requests),
orphans(seq, kind, parent_table, parent_id) AS (
  SELECT seq, kind, 'data_files', file_id FROM calls ANTI JOIN data_files USING (file_id)
  WHERE kind = 'place_file'
  UNION ALL SELECT seq, kind, 'disks', disk_id FROM calls ANTI JOIN disks USING (disk_id)
  WHERE kind IN ('place_file', 'attach_ram')
  UNION ALL SELECT seq, kind, 'rams', ram_id FROM calls ANTI JOIN rams USING (ram_id)
  WHERE kind = 'attach_ram'),
adds(add_seq, parent_table, parent_id) AS (
  SELECT seq, 'data_files', file_id FROM calls WHERE kind IN ('add_file', 'add_disk_and_file')
  UNION ALL SELECT seq, 'disks', disk_id FROM calls WHERE kind IN ('add_disk', 'add_disk_and_file')
  UNION ALL SELECT seq, 'rams', ram_id FROM calls WHERE kind = 'add_ram')
SELECT seq, kind, parent_table, parent_id, min(add_seq) AS first_add_seq
FROM orphans LEFT JOIN adds USING (parent_table, parent_id)
WHERE parent_id IS NOT NULL GROUP BY ALL
