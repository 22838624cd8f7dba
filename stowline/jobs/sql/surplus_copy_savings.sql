SELECT file_id, disk_id,
       first_value(disk_id) OVER (PARTITION BY file_id ORDER BY unit_cost, speed DESC, disk_id) AS kept_disk_id,
       file_size AS freed_space, file_size * unit_cost AS saving
FROM placements JOIN data_files USING (file_id) JOIN disks USING (disk_id)
QUALIFY disk_id <> kept_disk_id
