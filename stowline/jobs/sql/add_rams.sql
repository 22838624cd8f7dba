WITH calls AS (
  SELECT DISTINCT *, coalesce(ram_id >= 1 AND ram_size >= 1 AND company IS NOT NULL, false) AS valid
  FROM change_requests WHERE kind = 'add_ram'),
decided AS (
  SELECT *, CASE WHEN NOT valid THEN 'BAD_PARAMS'
                 WHEN ram_id IN (SELECT ram_id FROM rams)
                   OR seq > min(seq) OVER (PARTITION BY ram_id, valid) THEN 'ALREADY_EXISTS'
                 ELSE 'OK' END AS status
  FROM calls),
kept AS (
  SELECT ram_id, company, ram_size FROM rams
  UNION ALL SELECT ram_id, company, ram_size FROM decided WHERE status = 'OK')
SELECT seq, ram_id, status, kept.company AS stored_company, kept.ram_size AS stored_size
FROM decided LEFT JOIN kept USING (ram_id)
