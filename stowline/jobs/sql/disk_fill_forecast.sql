WITH asked AS (
  SELECT disk_id, f.file_size, floor(min(epoch(requested_at)) / 86400)::BIGINT AS asked_on
  FROM change_requests JOIN data_files f USING (file_id) JOIN disks USING (disk_id)
  WHERE kind = 'place_file' AND requested_at IS NOT NULL GROUP BY disk_id, file_id, f.file_size),
calendar AS (
  SELECT disk_id, unnest((SELECT generate_series(min(asked_on) - 1, max(asked_on)) FROM asked)) AS day
  FROM disks),
demand AS (
  SELECT c.disk_id, day, coalesce(sum(file_size), 0) AS total
  FROM calendar c LEFT JOIN asked a ON a.disk_id = c.disk_id AND asked_on <= day GROUP BY ALL)
SELECT disk_id, coalesce(regr_slope(total, day), 0) AS daily_growth,
       free_space / nullif(daily_growth, 0) AS days_to_full
FROM disks LEFT JOIN demand USING (disk_id) GROUP BY disk_id, free_space
