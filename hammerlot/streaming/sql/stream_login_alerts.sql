WITH windows AS (
    SELECT username, time_bucket(INTERVAL 10 MINUTE, attempted_at) AS window_start,
           count(*) FILTER (WHERE is_valid = 0) AS n_failed, count(user_id) AS n_ok
    FROM {{audit_logins}}
    WHERE username IS NOT NULL
    GROUP BY ALL
)
SELECT *, username IN (SELECT username FROM users) AS is_known FROM windows WHERE n_failed >= 5
