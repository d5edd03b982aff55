WITH checked AS (
    SELECT *, CASE WHEN request_id IN (SELECT user_id FROM users) THEN 'already_stored'
                   WHEN NOT regexp_matches(coalesce(username, ''), '[^ \t\r\n]')
                     OR NOT regexp_matches(coalesce(credential_digest, ''), '[^ \t\r\n]')
                       THEN 'missing_field'
                   WHEN length(username) > 64 THEN 'too_long'
                   WHEN username IN (SELECT username FROM users) THEN 'username_taken'
              END AS fault
    FROM (SELECT DISTINCT * FROM user_requests)
), judged AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                   WHEN row_number() OVER (
                       PARTITION BY username, fault ORDER BY requested_at, request_id) > 1
                       THEN 'duplicate'
                   ELSE 'accepted'
              END AS status
    FROM checked
)
SELECT request_id, username, status,
       CASE WHEN status = 'accepted' THEN request_id END AS user_id,
       CASE WHEN status = 'accepted' THEN requested_at END AS registered_at
FROM judged
