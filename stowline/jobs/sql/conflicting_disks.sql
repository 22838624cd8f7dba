SELECT DISTINCT disk_id FROM placements
WHERE file_id IN (SELECT file_id FROM placements GROUP BY file_id HAVING count(DISTINCT disk_id) > 1)
ORDER BY disk_id
