WITH calls AS (SELECT DISTINCT seq, ram_id, disk_id FROM change_requests WHERE kind = 'attach_ram')
SELECT *, CASE WHEN ram_id IS NULL OR disk_id IS NULL THEN 'ERROR'
               WHEN ram_id NOT IN (SELECT ram_id FROM rams)
                 OR disk_id NOT IN (SELECT disk_id FROM disks) THEN 'NOT_EXISTS'
               WHEN EXISTS (FROM attachments a WHERE a.ram_id = c.ram_id AND a.disk_id = c.disk_id)
                 OR seq > min(seq) OVER (PARTITION BY ram_id, disk_id) THEN 'ALREADY_EXISTS'
               ELSE 'OK' END AS status
FROM calls c
