WITH records AS (
  SELECT 'data_files' AS table_name, file_id AS id, file_id, file_type, file_size, count(*) AS n,
         CASE WHEN file_id || file_type || file_size IS NULL THEN 'missing'
              WHEN file_id < 1 OR file_size < 0 THEN 'range' END AS flaw
  FROM restored_data_files GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'disks' AS table_name, disk_id AS id, disk_id, company, speed, free_space, unit_cost, count(*) AS n,
         CASE WHEN disk_id || company || speed || free_space || unit_cost IS NULL THEN 'missing'
              WHEN disk_id < 1 OR speed < 1 OR free_space < 0 OR unit_cost < 1 THEN 'range' END AS flaw
  FROM restored_disks GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'rams' AS table_name, ram_id AS id, ram_id, company, ram_size, count(*) AS n,
         CASE WHEN ram_id || company || ram_size IS NULL THEN 'missing'
              WHEN ram_id < 1 OR ram_size < 1 THEN 'range' END AS flaw
  FROM restored_rams GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY table_name, id, flaw ORDER BY n DESC) AS place FROM records),
judged AS (
  SELECT *, CASE WHEN flaw IS NOT NULL THEN flaw
                 WHEN count(*) FILTER (place = 1) OVER (PARTITION BY table_name, id, flaw) > 1 THEN 'conflict'
                 WHEN place > 1 THEN 'outvoted' END AS verdict
  FROM ranked),
kept AS (SELECT table_name, id FROM judged WHERE verdict IS NULL),
links AS (
  SELECT 'placements' AS table_name, 'data_files' AS parent, file_id AS id, file_id, disk_id, count(*) AS n
  FROM restored_placements GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'attachments' AS table_name, 'rams' AS parent, ram_id AS id, ram_id, disk_id, count(*) AS n
  FROM restored_attachments GROUP BY ALL),
judged_links AS (
  SELECT links.*, CASE WHEN links.id IS NULL OR disk_id IS NULL THEN 'missing'
                       WHEN item.id IS NULL OR disk.id IS NULL THEN 'orphan' END AS verdict
  FROM links
  LEFT JOIN kept item ON item.table_name = parent AND item.id = links.id
  LEFT JOIN kept disk ON disk.table_name = 'disks' AND disk.id = disk_id)
SELECT table_name, file_id, disk_id, ram_id, file_type, file_size, company, speed, free_space, unit_cost,
       ram_size, coalesce(verdict, 'repeat') AS reason, n - (verdict IS NULL)::INTEGER AS row_count
FROM (FROM judged UNION ALL BY NAME FROM judged_links)
WHERE row_count > 0
