WITH copies AS (SELECT *, count(*) OVER (PARTITION BY disk_id) AS n FROM placements)
SELECT a.disk_id, b.disk_id AS other_disk_id, count(*) AS shared_files,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM copies a JOIN copies b USING (file_id)
WHERE a.disk_id < b.disk_id GROUP BY a.disk_id, b.disk_id, a.n, b.n HAVING similarity >= 0.5
