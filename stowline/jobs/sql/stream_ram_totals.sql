WITH events AS (
  SELECT ram_id, disk_id, seq, kind FROM change_requests WHERE kind IN ('attach_ram', 'detach_ram')
  UNION ALL SELECT ram_id, disk_id, NULL, 'attach_ram' FROM attachments),
attached AS (
  FROM events
  QUALIFY row_number() OVER (PARTITION BY ram_id, disk_id ORDER BY seq DESC NULLS LAST) = 1
      AND kind = 'attach_ram')
SELECT disk_id, count(ram_size) AS module_count, coalesce(sum(ram_size), -1)::BIGINT AS total_ram,
       coalesce(bool_and(r.company = d.company), true) AS is_exclusive
FROM disks d LEFT JOIN attached USING (disk_id) LEFT JOIN rams r USING (ram_id) GROUP BY disk_id
