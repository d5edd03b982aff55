SELECT min(attempt_id) AS first_attempt_id, attempted_at::DATE AS attempt_date,
       min(attempted_at) AS started_at, max(attempted_at) AS ended_at,
       count(DISTINCT attempt_id) AS n_attempts, count(DISTINCT a.username) AS n_usernames,
       count(DISTINCT u.username) AS n_known,
       count(DISTINCT u.username) FILTER (WHERE u.credential_digest = a.credential_digest)
           AS n_breached
FROM login_attempts a LEFT JOIN users u ON u.username = a.username
WHERE a.username IS NOT NULL AND a.credential_digest IS NOT NULL
GROUP BY a.credential_digest, attempt_date
HAVING n_usernames >= 10
