SELECT seq, disk_id, speed IS NOT NULL AS found, company, speed, free_space, unit_cost
FROM (SELECT DISTINCT seq, disk_id FROM read_requests WHERE kind = 'get_disk')
LEFT JOIN disks USING (disk_id)
