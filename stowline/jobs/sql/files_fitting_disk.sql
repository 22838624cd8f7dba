SELECT disk_id, generate_subscripts(ids, 1) AS rank, unnest(ids) AS file_id
FROM (SELECT disk_id, max(file_id, 5) AS ids
      FROM disks JOIN data_files ON file_size <= free_space GROUP BY disk_id)
