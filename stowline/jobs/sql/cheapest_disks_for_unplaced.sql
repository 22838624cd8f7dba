SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY unit_cost, speed DESC, disk_id) AS rank,
       disk_id, unit_cost * file_size AS storage_cost
FROM (FROM data_files ANTI JOIN placements USING (file_id)) JOIN disks ON file_size <= free_space
QUALIFY rank <= 5
