WITH calls AS (
  SELECT 'change' AS log_name, seq, kind, requested_at FROM change_requests
  UNION SELECT 'read', seq, kind, requested_at FROM read_requests)
SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start, log_name, kind,
       count(*) AS request_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM calls WHERE requested_at IS NOT NULL GROUP BY ALL
