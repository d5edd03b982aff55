SELECT category_id, count(*) AS n_watches, count(DISTINCT user_id) AS n_watchers,
       count(took_part) AS n_bid, count(*) FILTER (WHERE user_id = leader_id) AS n_won,
       n_bid / n_watches AS bid_rate, n_won / nullif(n_bid, 0) AS win_rate
FROM (SELECT DISTINCT * FROM wishlist)
JOIN users USING (user_id)
JOIN {{close_auctions}} USING (item_id)
LEFT JOIN (
    SELECT DISTINCT bidder_id AS user_id, item_id, true AS took_part
    FROM {{classify_bids}}
    WHERE outcome IN ('too_low', 'lead', 'buy_now')
) USING (user_id, item_id)
WHERE state <> 'open'
GROUP BY category_id
