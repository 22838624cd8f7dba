WITH calls AS (SELECT DISTINCT seq, ram_id, disk_id FROM change_requests WHERE kind = 'detach_ram')
SELECT *, if(EXISTS (FROM attachments a WHERE a.ram_id = c.ram_id AND a.disk_id = c.disk_id)
             AND seq = min(seq) OVER (PARTITION BY ram_id, disk_id), 'OK', 'NOT_EXISTS') AS status
FROM calls c
