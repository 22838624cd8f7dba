WITH copies AS (SELECT file_id, count(*) AS total_disks FROM placements GROUP BY file_id)
SELECT a.file_id, b.file_id AS other_file_id, count(*) AS shared_disks, total_disks,
       2 * count(*) >= total_disks AS is_close
FROM placements a JOIN copies USING (file_id) JOIN placements b USING (disk_id)
WHERE a.file_id <> b.file_id GROUP BY a.file_id, b.file_id, total_disks
UNION ALL
SELECT file_id, NULL, 0, 0, true FROM data_files ANTI JOIN placements USING (file_id)
