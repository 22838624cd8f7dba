SELECT 'disk' AS side, disk_id AS own_id, count(file_id) AS partner_count,
       min(file_id) AS lowest_partner_id, max(file_id) AS highest_partner_id
FROM disks LEFT JOIN data_files ON file_size <= free_space GROUP BY disk_id
UNION ALL
SELECT 'file', file_id, count(disk_id), min(disk_id), max(disk_id)
FROM data_files LEFT JOIN disks ON file_size <= free_space GROUP BY file_id
