WITH calls AS (SELECT DISTINCT seq, disk_id FROM change_requests WHERE kind = 'delete_disk'),
decided AS (
  SELECT *, disk_id IN (SELECT disk_id FROM disks) AND seq = min(seq) OVER (PARTITION BY disk_id) AS ok
  FROM calls)
SELECT seq, disk_id, if(ok, 'OK', 'NOT_EXISTS') AS status,
       if(ok, (SELECT count(*) FROM placements p WHERE p.disk_id = j.disk_id), 0) AS placements_removed,
       if(ok, (SELECT count(*) FROM attachments a WHERE a.disk_id = j.disk_id), 0) AS attachments_removed
FROM decided j
