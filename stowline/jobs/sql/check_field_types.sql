WITH layouts(table_name, names) AS (
  VALUES ('data_files', ['file_id', 'file_type', 'file_size']),
         ('disks', ['disk_id', 'company', 'speed', 'free_space', 'unit_cost']),
         ('rams', ['ram_id', 'company', 'ram_size']),
         ('placements', ['file_id', 'disk_id']), ('attachments', ['ram_id', 'disk_id'])),
lines AS (SELECT DISTINCT line_no, table_name, string_split(raw_line, chr(9)) AS f FROM import_lines),
fields AS (
  SELECT line_no, table_name, unnest(names) AS column_name, unnest(f) AS raw_value
  FROM lines JOIN layouts USING (table_name) WHERE len(f) = len(names))
SELECT *, CASE WHEN NOT regexp_full_match(raw_value, ' *[+-]?[0-9]+ *') THEN 'not_integer'
               WHEN try_cast(trim(raw_value) AS BIGINT) IS NULL THEN 'overflow' END AS problem
FROM fields
WHERE column_name NOT IN ('file_type', 'company') AND raw_value <> '\N' AND problem IS NOT NULL
