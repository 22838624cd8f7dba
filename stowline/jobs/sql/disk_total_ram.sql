WITH asked AS (
  SELECT disk_id FROM disks
  UNION SELECT disk_id FROM read_requests WHERE kind = 'disk_total_ram' AND disk_id IS NOT NULL)
SELECT disk_id, coalesce(sum(ram_size), -1)::BIGINT AS total_ram
FROM asked LEFT JOIN attachments USING (disk_id) LEFT JOIN rams USING (ram_id)
GROUP BY disk_id
