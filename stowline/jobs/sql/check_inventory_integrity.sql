WITH marked(table_name, id, lacking, too_low, orphan) AS (
  SELECT 'data_files', [file_id], file_id || file_type || file_size IS NULL,
         file_id < 1 OR file_size < 0, false
  FROM data_files
  UNION ALL
  SELECT 'disks', [disk_id], disk_id || company || speed || free_space || unit_cost IS NULL,
         disk_id < 1 OR speed < 1 OR free_space < 0 OR unit_cost < 1, false
  FROM disks
  UNION ALL
  SELECT 'rams', [ram_id], ram_id || company || ram_size IS NULL, ram_id < 1 OR ram_size < 1, false
  FROM rams
  UNION ALL
  SELECT 'placements', [file_id, disk_id], file_id IS NULL OR disk_id IS NULL, false,
         (file_id IN (SELECT file_id FROM data_files) AND disk_id IN (SELECT disk_id FROM disks)) IS NOT TRUE
  FROM placements
  UNION ALL
  SELECT 'attachments', [ram_id, disk_id], ram_id IS NULL OR disk_id IS NULL, false,
         (ram_id IN (SELECT ram_id FROM rams) AND disk_id IN (SELECT disk_id FROM disks)) IS NOT TRUE
  FROM attachments)
SELECT table_name, count(id) AS row_count, count(*) FILTER (lacking) AS missing_values,
       count(*) FILTER (too_low) AS out_of_range, count(id) - count(DISTINCT id) AS duplicate_keys,
       count(*) FILTER (orphan AND NOT lacking) AS orphans
FROM (VALUES ('data_files'), ('disks'), ('rams'), ('placements'), ('attachments')) tables(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
