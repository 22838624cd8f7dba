WITH asked AS (
  SELECT disk_id FROM disks
  UNION SELECT disk_id FROM read_requests WHERE kind = 'company_exclusive' AND disk_id IS NOT NULL)
SELECT disk_id, bool_and(d.company IS NOT NULL AND coalesce(r.company = d.company, true)) AS is_exclusive
FROM asked LEFT JOIN disks d USING (disk_id)
LEFT JOIN attachments USING (disk_id) LEFT JOIN rams r USING (ram_id)
GROUP BY disk_id
