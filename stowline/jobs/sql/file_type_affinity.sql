WITH present AS (SELECT DISTINCT disk_id, file_type AS t FROM placements JOIN data_files USING (file_id)),
fleet AS (SELECT count(DISTINCT disk_id) FROM present),
singles AS (SELECT t, count(*) AS n FROM present GROUP BY t HAVING 50 * n >= (FROM fleet)),
common AS (FROM present JOIN singles USING (t)),
givens AS (
  SELECT *, count(*) OVER (PARTITION BY first_type, second_type) AS given_count
  FROM (SELECT disk_id, t AS first_type, NULL AS second_type FROM common
        UNION ALL SELECT disk_id, a.t, b.t FROM common a JOIN common b USING (disk_id) WHERE a.t < b.t))
SELECT first_type, second_type, t AS implied_type, count(*) AS disk_count,
       disk_count / given_count AS confidence, confidence * (FROM fleet) / n AS lift
FROM givens JOIN common USING (disk_id)
WHERE t <> first_type AND t IS DISTINCT FROM second_type
GROUP BY first_type, second_type, t, given_count, n
HAVING 50 * disk_count >= (FROM fleet) AND confidence >= 0.5
