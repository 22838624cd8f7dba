SELECT seq, ram_id, ram_size IS NOT NULL AS found, company, ram_size
FROM (SELECT DISTINCT seq, ram_id FROM read_requests WHERE kind = 'get_ram')
LEFT JOIN rams USING (ram_id)
