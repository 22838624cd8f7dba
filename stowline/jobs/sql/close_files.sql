WITH copies AS (SELECT file_id, count(*) AS total FROM placements GROUP BY file_id),
close AS (
  SELECT a.file_id, b.file_id AS other_file_id
  FROM placements a JOIN copies USING (file_id) JOIN placements b USING (disk_id)
  GROUP BY a.file_id, b.file_id, total HAVING 2 * count(*) >= total
  UNION ALL
  SELECT file_id, unnest((SELECT min(file_id, 11) FROM data_files))
  FROM data_files ANTI JOIN placements USING (file_id))
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY other_file_id) AS rank, other_file_id
FROM close WHERE file_id <> other_file_id QUALIFY rank <= 10
