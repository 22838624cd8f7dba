SELECT row_number() OVER (ORDER BY count(*) DESC, speed DESC, disk_id) AS rank,
       disk_id, count(*) AS file_count, speed
FROM disks JOIN data_files ON file_size <= free_space
GROUP BY disk_id, speed ORDER BY rank LIMIT 5
