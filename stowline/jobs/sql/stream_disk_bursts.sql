WITH calls AS (
  SELECT DISTINCT seq, disk_id, file_id, make_timestamp(epoch_us(requested_at)) AS moment
  FROM change_requests WHERE kind = 'place_file' AND disk_id IS NOT NULL AND requested_at IS NOT NULL),
marked AS (
  SELECT *, moment > lag(moment) OVER (PARTITION BY disk_id ORDER BY moment) + INTERVAL 10 MINUTES AS begins
  FROM calls),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY disk_id ORDER BY moment) AS burst FROM marked)
SELECT disk_id, min(moment) AS first_at, max(moment) AS last_at, count(*) AS request_count,
       coalesce(sum(file_size), 0)::BIGINT AS requested_size
FROM numbered LEFT JOIN data_files USING (file_id) GROUP BY disk_id, burst
