SELECT company, count(*) AS disk_count, sum(ram)::BIGINT AS total_ram,
       sum(free_space)::BIGINT AS total_free_space
FROM disks
JOIN (SELECT disk_id, sum(ram_size) AS ram FROM attachments JOIN rams USING (ram_id) GROUP BY disk_id)
  USING (disk_id)
WHERE ram >= 65536 AND company <> 'O''Tarvixen'
GROUP BY company
