WITH audit AS {{audit_logins}}, suspects AS (
    SELECT ok.attempt_id, ok.user_id, ok.attempted_at, count(*) AS n_failures
    FROM audit ok JOIN audit failed ON failed.username = ok.username
    WHERE ok.is_valid = 1 AND failed.is_valid = 0 AND failed.attempted_at < ok.attempted_at
      AND failed.attempted_at >= ok.attempted_at - INTERVAL 15 MINUTE
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT suspects.*, count(DISTINCT bid_id) AS n_bids, max(amount) AS max_amount
FROM suspects
LEFT JOIN bids
    ON bidder_id = user_id AND placed_at BETWEEN attempted_at AND attempted_at + INTERVAL 1 HOUR
GROUP BY ALL
