WITH firsts AS (
  SELECT file_id, disk_id AS named_disk FROM change_requests WHERE kind = 'unplace_file'
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY seq) = 1),
removed AS (
  SELECT disk_id, file_size, disk_id IS NOT DISTINCT FROM named_disk AS is_named
  FROM placements JOIN firsts USING (file_id) JOIN data_files USING (file_id))
SELECT disk_id, count(file_size) AS files_removed,
       coalesce(sum(file_size) FILTER (is_named), 0)::BIGINT AS refunded,
       coalesce(sum(file_size) FILTER (NOT is_named), 0)::BIGINT AS lost_space,
       disks.free_space + refunded AS free_space
FROM disks LEFT JOIN removed USING (disk_id)
GROUP BY disk_id, disks.free_space
