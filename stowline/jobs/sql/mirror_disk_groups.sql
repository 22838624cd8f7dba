SELECT disk_id, min(disk_id) OVER same AS group_id, count(*) OVER same AS group_size, len(files) AS file_count
FROM (SELECT disk_id, list(file_id ORDER BY file_id) AS files FROM placements GROUP BY disk_id)
WINDOW same AS (PARTITION BY files) QUALIFY group_size > 1
