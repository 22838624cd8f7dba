WITH causes(table_name, member_id, disk_id, seq, kind) AS (
  SELECT 'placements', l.file_id, l.disk_id, seq, kind
  FROM placements l JOIN change_requests USING (file_id) WHERE kind = 'delete_file'
  UNION ALL SELECT 'placements', l.file_id, l.disk_id, seq, kind
  FROM placements l JOIN change_requests USING (disk_id) WHERE kind = 'delete_disk'
  UNION ALL SELECT 'attachments', l.ram_id, l.disk_id, seq, kind
  FROM attachments l JOIN change_requests USING (ram_id) WHERE kind = 'delete_ram'
  UNION ALL SELECT 'attachments', l.ram_id, l.disk_id, seq, kind
  FROM attachments l JOIN change_requests USING (disk_id) WHERE kind = 'delete_disk')
SELECT table_name, member_id, disk_id, min(seq) AS cause_seq, arg_min(kind, seq) AS cause_kind
FROM causes GROUP BY ALL
