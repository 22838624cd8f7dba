WITH calls AS (
  SELECT DISTINCT * FROM read_requests
  WHERE kind IN ('avg_file_size', 'disk_total_ram', 'cost_by_type', 'company_exclusive')),
copies AS (FROM placements JOIN data_files USING (file_id) JOIN disks USING (disk_id)),
means AS (SELECT disk_id, avg(file_size) AS mean FROM copies GROUP BY disk_id),
costs AS (SELECT file_type AS text_arg, sum(file_size * unit_cost) AS cost FROM copies GROUP BY file_type),
memory AS (
  SELECT disk_id, sum(ram_size) AS ram, coalesce(bool_and(r.company = d.company), true) AS one_vendor
  FROM disks d LEFT JOIN attachments USING (disk_id) LEFT JOIN rams r USING (ram_id) GROUP BY disk_id)
SELECT seq, kind,
       CASE WHEN kind = 'avg_file_size'
            THEN if(disk_id IS NULL AND text_arg IS NOT NULL, -1, coalesce(mean, 0)) END AS avg_size,
       CASE kind WHEN 'disk_total_ram' THEN coalesce(ram, -1)
                 WHEN 'cost_by_type' THEN if(text_arg IS NULL AND file_id IS NOT NULL, -1, coalesce(cost, 0))
       END::BIGINT AS amount,
       CASE WHEN kind = 'company_exclusive' THEN coalesce(one_vendor, false) END AS is_exclusive
FROM calls LEFT JOIN means USING (disk_id) LEFT JOIN memory USING (disk_id) LEFT JOIN costs USING (text_arg)
