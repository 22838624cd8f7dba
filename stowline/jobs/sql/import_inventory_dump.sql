WITH lines AS (SELECT DISTINCT line_no, table_name, string_split(raw_line, chr(9)) AS f FROM import_lines),
-- Each table's columns in order, as the lowest value allowed; null marks text.
layouts(table_name, lowest, is_link) AS (
  VALUES ('data_files', [1, NULL, 0], false), ('disks', [1, NULL, 1, 0, 1], false),
         ('rams', [1, NULL, 1], false), ('placements', [1, 1], true), ('attachments', [1, 1], true)),
fields AS (
  SELECT line_no, table_name, is_link, generate_subscripts(f, 1) AS place,
         nullif(unnest(f), '\N') AS raw, unnest(lowest) AS lowest
  FROM lines JOIN layouts USING (table_name) WHERE len(f) = len(lowest)),
numbers AS (
  SELECT *, CASE WHEN regexp_full_match(raw, ' *[+-]?[0-9]+ *') THEN try_cast(trim(raw) AS BIGINT) END AS n
  FROM fields),
parsed AS (
  SELECT line_no, table_name, is_link,
         max(n) FILTER (place = 1) AS id, max(n) FILTER (is_link AND place = 2) AS disk_id,
         CASE WHEN bool_or(lowest IS NOT NULL AND raw IS NOT NULL AND n IS NULL) THEN 'type'
              WHEN bool_or(raw IS NULL) THEN 'missing'
              WHEN bool_or(NOT is_link AND n < lowest) THEN 'range' END AS flaw
  FROM numbers GROUP BY line_no, table_name, is_link),
records AS (SELECT DISTINCT table_name, id FROM parsed WHERE flaw IS NULL AND NOT is_link),
decided AS (
  SELECT p.line_no,
         CASE WHEN flaw IS NOT NULL THEN flaw
              WHEN is_link AND (m.id IS NULL OR d.id IS NULL) THEN 'orphan'
              WHEN p.line_no > min(p.line_no) OVER (PARTITION BY p.table_name, p.id, disk_id, flaw)
                THEN 'duplicate' END AS reason
  FROM parsed p
  LEFT JOIN records m
    ON m.id = p.id AND m.table_name = if(p.table_name = 'placements', 'data_files', 'rams')
  LEFT JOIN records d ON d.id = p.disk_id AND d.table_name = 'disks'),
reasons AS (
  SELECT l.line_no, table_name, if(j.line_no IS NULL, 'shape', reason) AS reason
  FROM lines l LEFT JOIN decided j ON j.line_no = l.line_no)
SELECT line_no, table_name,
       CASE WHEN reason IS NULL THEN 'OK'
            WHEN reason = 'orphan' THEN 'NOT_EXISTS'
            WHEN reason = 'duplicate' THEN 'ALREADY_EXISTS'
            WHEN reason IN ('shape', 'type') OR table_name = 'attachments' THEN 'ERROR'
            ELSE 'BAD_PARAMS' END AS status,
       reason
FROM reasons
