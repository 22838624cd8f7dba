SELECT a.file_id, b.file_id AS other_file_id, disk_id
FROM placements a JOIN placements b USING (disk_id) WHERE a.file_id <> b.file_id
