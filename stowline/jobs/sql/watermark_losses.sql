WITH calls AS (
  SELECT 'change_requests' AS log_name, seq, epoch_us(requested_at) AS moment FROM change_requests
  UNION
  SELECT 'read_requests', seq, epoch_us(requested_at) FROM read_requests),
lags AS (
  SELECT log_name, max(moment) OVER (PARTITION BY log_name ORDER BY seq) - moment AS behind
  FROM calls WHERE moment IS NOT NULL),
tried AS (
  SELECT *, unnest([0, 60, 600, 3600, 21600, 86400, 259200, 604800])::BIGINT AS watermark_seconds FROM lags)
SELECT log_name, count(*) AS timed_calls, watermark_seconds,
       count(*) FILTER (behind > watermark_seconds * 1000000) AS late_calls,
       late_calls / timed_calls AS late_share
FROM tried GROUP BY log_name, watermark_seconds
