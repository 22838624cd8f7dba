SELECT 'file' AS asset, file_id AS asset_id, 'unplaced' AS reason, file_size AS idle_size
FROM data_files ANTI JOIN placements USING (file_id)
UNION ALL
SELECT 'disk', disk_id, 'empty', free_space FROM disks ANTI JOIN placements USING (disk_id)
UNION ALL
SELECT 'ram', ram_id, if(ram_id IN (SELECT ram_id FROM attachments), 'only_empty_disks', 'unattached'), ram_size
FROM rams WHERE ram_id NOT IN (SELECT ram_id FROM attachments SEMI JOIN placements USING (disk_id))
