SELECT attempt_id, a.username, attempted_at, (min(user_id) IS NOT NULL)::INT AS is_valid,
       if(min(user_id) IS NULL, 'login_failed', 'login_ok') AS message, min(user_id) AS user_id
FROM login_attempts a
LEFT JOIN users u ON u.username = a.username AND u.credential_digest = a.credential_digest
GROUP BY attempt_id, a.username, attempted_at
