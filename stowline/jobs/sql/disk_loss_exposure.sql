WITH copies AS (
  SELECT *, count(*) OVER (PARTITION BY file_id) AS n FROM placements JOIN data_files USING (file_id))
SELECT disk_id, count(*) FILTER (n = 1) AS files_lost,
       coalesce(sum(file_size) FILTER (n = 1), 0)::BIGINT AS size_lost,
       count(*) FILTER (n = 2) AS files_left_single,
       first(file_id ORDER BY file_size DESC, file_id) FILTER (n = 1) AS largest_lost_file_id
FROM disks LEFT JOIN copies USING (disk_id) GROUP BY disk_id
