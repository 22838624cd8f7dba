WITH calls AS (SELECT DISTINCT * FROM change_requests),
-- Text stands in by its length, which is null exactly when the text is.
arguments AS (
  SELECT seq, kind, unnest(['file_id', 'file_type', 'file_size']) AS column_name,
         unnest([file_id, length(file_type), file_size]) AS given, unnest([1, 0, 0]) AS lowest
  FROM calls WHERE kind IN ('add_file', 'add_disk_and_file')
  UNION ALL
  SELECT seq, kind, unnest(['disk_id', 'company', 'speed', 'free_space', 'unit_cost']),
         unnest([disk_id, length(company), speed, free_space, unit_cost]), unnest([1, 0, 1, 0, 1])
  FROM calls WHERE kind IN ('add_disk', 'add_disk_and_file')
  UNION ALL
  SELECT seq, kind, unnest(['ram_id', 'company', 'ram_size']),
         unnest([ram_id, length(company), ram_size]), unnest([1, 0, 1])
  FROM calls WHERE kind = 'add_ram'
  UNION ALL
  SELECT seq, kind, unnest(['file_id', 'disk_id']), unnest([file_id, disk_id]), NULL
  FROM calls WHERE kind = 'place_file'
  UNION ALL
  SELECT seq, kind, unnest(['ram_id', 'disk_id']), unnest([ram_id, disk_id]), NULL
  FROM calls WHERE kind = 'attach_ram')
SELECT seq, kind, column_name, if(given IS NULL, 'missing', 'range') AS violation, given AS bad_value
FROM arguments WHERE given IS NULL OR given < lowest
