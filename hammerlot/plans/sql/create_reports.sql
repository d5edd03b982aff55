WITH judged AS (
    SELECT *, CASE WHEN reporter_id IS NULL OR reporter_id NOT IN (SELECT user_id FROM users)
                       THEN 'unknown_reporter'
                   WHEN reported_user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_target'
                   WHEN NOT regexp_matches(coalesce(reason, ''), '[^ \t\r\n]') THEN 'missing_field'
                   ELSE 'accepted'
              END AS status
    FROM (SELECT DISTINCT * FROM report_requests)
)
SELECT *, CASE WHEN status = 'accepted' THEN request_id END AS report_id FROM judged
