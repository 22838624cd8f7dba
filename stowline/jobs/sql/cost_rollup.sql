SELECT ['company_and_type', 'company', 'type', 'total'][grouping(company, file_type) + 1] AS grain,
       company, file_type, count(*) AS copy_count, count(DISTINCT file_id) AS file_count,
       sum(file_size)::BIGINT AS total_size, sum(file_size * unit_cost)::BIGINT AS total_cost
FROM placements JOIN data_files USING (file_id) JOIN disks USING (disk_id)
GROUP BY CUBE (company, file_type) HAVING count(*) > 0
