WITH compared(table_name, file_id, disk_id, ram_id, in_snapshot, is_restored, differences) AS (
  SELECT 'data_files', coalesce(s.file_id, r.file_id), NULL, NULL, s.file_id IS NOT NULL, r.present,
         [if(s.file_size IS DISTINCT FROM r.file_size, 'file_size', NULL),
          if(s.file_type IS DISTINCT FROM r.file_type, 'file_type', NULL)]
  FROM data_files s
  FULL JOIN (SELECT *, true AS present FROM restored_data_files) r ON s.file_id = r.file_id
  UNION ALL
  SELECT 'disks', NULL, coalesce(s.disk_id, r.disk_id), NULL, s.disk_id IS NOT NULL, r.present,
         [if(s.company IS DISTINCT FROM r.company, 'company', NULL),
          if(s.free_space IS DISTINCT FROM r.free_space, 'free_space', NULL),
          if(s.speed IS DISTINCT FROM r.speed, 'speed', NULL),
          if(s.unit_cost IS DISTINCT FROM r.unit_cost, 'unit_cost', NULL)]
  FROM disks s FULL JOIN (SELECT *, true AS present FROM restored_disks) r ON s.disk_id = r.disk_id
  UNION ALL
  SELECT 'rams', NULL, NULL, coalesce(s.ram_id, r.ram_id), s.ram_id IS NOT NULL, r.present,
         [if(s.company IS DISTINCT FROM r.company, 'company', NULL),
          if(s.ram_size IS DISTINCT FROM r.ram_size, 'ram_size', NULL)]
  FROM rams s FULL JOIN (SELECT *, true AS present FROM restored_rams) r ON s.ram_id = r.ram_id
  UNION ALL
  SELECT 'placements', coalesce(s.file_id, r.file_id), coalesce(s.disk_id, r.disk_id), NULL,
         s.file_id IS NOT NULL, r.present, []
  FROM placements s FULL JOIN (SELECT *, true AS present FROM restored_placements) r
    ON s.file_id = r.file_id AND s.disk_id = r.disk_id
  UNION ALL
  SELECT 'attachments', NULL, coalesce(s.disk_id, r.disk_id), coalesce(s.ram_id, r.ram_id),
         s.ram_id IS NOT NULL, r.present, []
  FROM attachments s FULL JOIN (SELECT *, true AS present FROM restored_attachments) r
    ON s.ram_id = r.ram_id AND s.disk_id = r.disk_id),
keys AS (
  SELECT table_name, file_id, disk_id, ram_id, in_snapshot, count(is_restored) AS restored_rows,
         list_sort(list_distinct(flatten(list(differences)))) AS differences
  FROM compared GROUP BY table_name, file_id, disk_id, ram_id, in_snapshot)
SELECT table_name, file_id, disk_id, ram_id,
       CASE WHEN restored_rows = 0 THEN 'missing' WHEN NOT in_snapshot THEN 'extra'
            WHEN len(differences) > 0 THEN 'changed' WHEN restored_rows > 1 THEN 'repeated'
       END AS finding,
       restored_rows, if(finding = 'changed', differences, []) AS changed_columns
FROM keys WHERE finding IS NOT NULL
