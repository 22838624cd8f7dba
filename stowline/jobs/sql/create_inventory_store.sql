SELECT table_name, file_id, disk_id, ram_id, file_type, file_size,
       company, speed, free_space, unit_cost, ram_size
FROM (SELECT 'data_files' AS table_name, * FROM data_files
      UNION ALL BY NAME SELECT 'disks' AS table_name, * FROM disks
      UNION ALL BY NAME SELECT 'rams' AS table_name, * FROM rams
      UNION ALL BY NAME SELECT 'placements' AS table_name, * FROM placements
      UNION ALL BY NAME SELECT 'attachments' AS table_name, * FROM attachments)
