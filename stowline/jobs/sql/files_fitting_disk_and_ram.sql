WITH limits AS (
  SELECT disk_id, least(free_space, sum(ram_size))::BIGINT AS bound
  FROM disks JOIN attachments USING (disk_id) JOIN rams USING (ram_id) GROUP BY disk_id, free_space)
SELECT disk_id, generate_subscripts(ids, 1) AS rank, unnest(ids) AS file_id
FROM (SELECT disk_id, min(file_id, 5) AS ids
      FROM limits JOIN data_files ON file_size <= bound GROUP BY disk_id)
