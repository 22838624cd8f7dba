WITH gone_rams AS (SELECT ram_id FROM change_requests WHERE kind = 'delete_ram'),
gone_disks AS (SELECT disk_id FROM change_requests WHERE kind = 'delete_disk'),
stored AS (
  SELECT 'data_files' AS table_name FROM data_files
  UNION ALL BY NAME SELECT 'disks' AS table_name, disk_id FROM disks
  UNION ALL BY NAME SELECT 'rams' AS table_name, ram_id FROM rams
  UNION ALL BY NAME SELECT 'placements' AS table_name, disk_id FROM placements
  UNION ALL BY NAME SELECT 'attachments' AS table_name, ram_id, disk_id FROM attachments),
kept AS (FROM stored ANTI JOIN gone_rams USING (ram_id)),
names AS (SELECT unnest(['data_files', 'disks', 'rams', 'placements', 'attachments']) AS name),
cells AS (SELECT *, unnest(['loaded', 'committed', 'pending', 'outside', 'rolled_back']) AS stage FROM names)
SELECT stage, name AS table_name,
       CASE stage
         WHEN 'loaded' THEN (SELECT count(*) FROM stored WHERE table_name = name)
         WHEN 'pending' THEN (SELECT count(*) FROM kept ANTI JOIN gone_disks USING (disk_id)
                              WHERE table_name = name)
         ELSE (SELECT count(*) FROM kept WHERE table_name = name) END AS row_count
FROM cells
