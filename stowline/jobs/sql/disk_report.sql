WITH copies AS (SELECT file_id, count(*) AS n FROM placements GROUP BY file_id),
usage AS (
  SELECT disk_id, count(file_id) AS file_count, coalesce(sum(file_size), 0)::BIGINT AS used_space,
         coalesce(avg(file_size), 0) AS avg_size, coalesce(bool_or(n > 1), false) AS is_conflicting
  FROM disks LEFT JOIN placements USING (disk_id)
  LEFT JOIN data_files USING (file_id) LEFT JOIN copies USING (file_id) GROUP BY disk_id),
memory AS (
  SELECT disk_id, coalesce(sum(ram_size), -1)::BIGINT AS total_ram,
         coalesce(bool_and(r.company = d.company), true) AS is_exclusive
  FROM disks d LEFT JOIN attachments USING (disk_id) LEFT JOIN rams r USING (ram_id) GROUP BY disk_id)
SELECT disk_id, company, free_space, file_count, used_space, avg_size,
       used_space / nullif(used_space + free_space, 0) AS fill_ratio,
       used_space * unit_cost AS storage_cost, total_ram, is_exclusive, is_conflicting,
       (SELECT count(*) FROM data_files WHERE file_size <= free_space) AS fitting_files,
       (SELECT count(*) FROM data_files WHERE file_size <= least(free_space, total_ram))
         AS fitting_files_with_ram
FROM disks JOIN usage USING (disk_id) JOIN memory USING (disk_id)
