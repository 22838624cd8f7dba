WITH homes AS (
  SELECT file_size, list_sort(list(disk_id)) AS holders
  FROM placements JOIN data_files USING (file_id) GROUP BY file_id, file_size),
pairs AS (SELECT DISTINCT holders AS pair FROM homes WHERE len(holders) = 2),
failed AS (SELECT pair, unnest([pair, pair[:1], pair[2:]]) AS holders FROM pairs)
SELECT pair[1] AS disk_id, pair[2] AS other_disk_id,
       count(*) FILTER (holders = pair) AS files_lost_jointly,
       (sum(file_size) FILTER (holders = pair))::BIGINT AS size_lost_jointly,
       count(*) AS files_lost, sum(file_size)::BIGINT AS size_lost
FROM failed JOIN homes USING (holders) GROUP BY pair
