WITH centred AS (
  SELECT *, avg(ln(unit_cost)) OVER maker AS mean_cost,
         if(min(speed) OVER maker < max(speed) OVER maker, ln(speed) - avg(ln(speed)) OVER maker, 0) AS x
  FROM disks WINDOW maker AS (PARTITION BY company)),
fit AS (SELECT coalesce(sum(x * (ln(unit_cost) - mean_cost)) / nullif(sum(x * x), 0), 0) FROM centred)
SELECT *, unit_cost / expected_cost AS price_ratio
FROM (SELECT disk_id, unit_cost, exp(mean_cost + x * (FROM fit)) AS expected_cost FROM centred)
