SELECT b.*, received_at > placed_at + INTERVAL 10 MINUTE AS is_late,
       CASE WHEN l.item_id IS NULL THEN 'unknown_item'
            WHEN user_id IS NULL THEN 'unknown_bidder'
            WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
            WHEN bidder_id = seller_id THEN 'self_bid'
            WHEN placed_at < listed_at THEN 'before_open'
            WHEN placed_at > closed_at THEN 'after_deadline'
            ELSE 'eligible'
       END AS screening
FROM (SELECT DISTINCT * FROM bids) b
LEFT JOIN listings l ON l.item_id = b.item_id
LEFT JOIN users ON user_id = bidder_id
