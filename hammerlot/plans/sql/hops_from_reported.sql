WITH RECURSIVE partners AS (
    SELECT DISTINCT unnest([buyer_id, seller_id]) AS a, unnest([seller_id, buyer_id]) AS b
    FROM {{settle_auctions}}
), reached (user_id, hops, nearest_flagged_id) USING KEY (user_id) AS (
    SELECT reported_user_id, 0, reported_user_id
    FROM {{create_reports}}
    WHERE status = 'accepted' AND requested_at <= :as_of AND reported_user_id <> reporter_id
    GROUP BY reported_user_id
    HAVING count(DISTINCT reporter_id) >= 3
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_flagged_id)
    FROM reached JOIN partners ON a = user_id
    WHERE b NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY b
)
SELECT * FROM reached
