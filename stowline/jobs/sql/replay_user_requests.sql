WITH adds AS (
  SELECT user_id, user_name, NULL::BIGINT AS seq FROM app_users
  UNION ALL SELECT user_id, user_name, seq FROM user_requests
            WHERE kind = 'add_user' AND user_id IS NOT NULL AND user_name IS NOT NULL)
SELECT user_id, user_name FROM adds a
WHERE NOT EXISTS (FROM user_requests d
                  WHERE kind = 'delete_user' AND dry_run IS NOT TRUE AND d.user_id = a.user_id
                    AND (a.seq IS NULL OR d.seq > a.seq))
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq NULLS FIRST) = 1
