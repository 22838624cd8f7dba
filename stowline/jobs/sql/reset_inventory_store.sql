WITH counts(table_name, loaded, width) AS (
  SELECT 'data_files', count(*), 3 FROM data_files
  UNION ALL SELECT 'disks', count(*), 5 FROM disks
  UNION ALL SELECT 'rams', count(*), 3 FROM rams
  UNION ALL SELECT 'placements', count(*), 2 FROM placements
  UNION ALL SELECT 'attachments', count(*), 2 FROM attachments),
stages AS (
  SELECT *, unnest(['loaded', 'cleared', 'reloaded', 'dropped', 'dropped_again', 'recreated']) AS stage
  FROM counts)
SELECT stage, table_name, stage NOT LIKE 'dropped%' AS present,
       CASE WHEN stage LIKE '%loaded' THEN loaded WHEN present THEN 0 END AS row_count,
       CASE WHEN present THEN width::BIGINT END AS column_count
FROM stages
