WITH own AS (
    SELECT bidder_id AS user_id, item_id, max(amount) AS own_best_bid
    FROM {{classify_bids}}
    WHERE outcome IN ('lead', 'too_low')
    GROUP BY ALL
)
SELECT user_id, item_id, closed_at, coalesce(max_bid, starting_price) AS current_price, own_best_bid
FROM (SELECT DISTINCT * FROM wishlist)
JOIN users USING (user_id)
JOIN {{available_items}} USING (item_id)
LEFT JOIN own USING (user_id, item_id)
WHERE closed_at <= :as_of + INTERVAL 48 HOUR
  AND user_id <> seller_id AND user_id IS DISTINCT FROM leader_id
