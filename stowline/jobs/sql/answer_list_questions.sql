WITH calls AS (
  SELECT DISTINCT seq, kind, if(kind = 'close_files', file_id, disk_id) AS id FROM read_requests
  WHERE kind IN ('files_fitting_disk', 'files_fitting_disk_and_ram', 'close_files')),
limits AS (
  SELECT disk_id, least(free_space, sum(ram_size))::BIGINT AS bound
  FROM disks JOIN attachments USING (disk_id) JOIN rams USING (ram_id) GROUP BY disk_id, free_space),
copies AS (SELECT file_id, count(*) AS total FROM placements GROUP BY file_id),
close AS (
  SELECT a.file_id, b.file_id AS other_id
  FROM placements a JOIN copies USING (file_id) JOIN placements b USING (disk_id)
  GROUP BY a.file_id, b.file_id, total HAVING 2 * count(*) >= total
  UNION ALL
  SELECT file_id, unnest((SELECT min(file_id, 11) FROM data_files))
  FROM data_files ANTI JOIN placements USING (file_id)),
lists(kind, id, ids) AS (
  SELECT 'files_fitting_disk', disk_id, max(file_id, 5)
  FROM disks JOIN data_files ON file_size <= free_space GROUP BY disk_id
  UNION ALL SELECT 'files_fitting_disk_and_ram', disk_id, min(file_id, 5)
  FROM limits JOIN data_files ON file_size <= bound GROUP BY disk_id
  UNION ALL SELECT 'close_files', file_id, min(other_id, 10)
  FROM close WHERE file_id <> other_id GROUP BY file_id)
SELECT seq, kind, coalesce(ids, []) AS file_ids FROM calls LEFT JOIN lists USING (kind, id)
