WITH copies AS (
  SELECT disk_id, file_size,
         EXISTS (FROM change_requests c WHERE kind = 'delete_file' AND c.file_id = p.file_id) AS gone
  FROM placements p JOIN data_files USING (file_id))
SELECT disk_id, count(*) FILTER (gone) AS files_removed, count(*) FILTER (NOT gone) AS files_left,
       coalesce(sum(file_size) FILTER (gone), 0)::BIGINT AS refunded,
       disks.free_space + refunded AS free_space
FROM disks LEFT JOIN copies USING (disk_id)
GROUP BY disk_id, disks.free_space
