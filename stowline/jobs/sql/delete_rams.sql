WITH calls AS (SELECT DISTINCT seq, ram_id FROM change_requests WHERE kind = 'delete_ram'),
decided AS (
  SELECT *, ram_id IN (SELECT ram_id FROM rams) AND seq = min(seq) OVER (PARTITION BY ram_id) AS ok
  FROM calls)
SELECT seq, ram_id, if(ok, 'OK', 'NOT_EXISTS') AS status,
       if(ok, (SELECT count(*) FROM attachments a WHERE a.ram_id = j.ram_id), 0) AS attachments_removed
FROM decided j
