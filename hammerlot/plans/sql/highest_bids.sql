SELECT item_id, amount AS max_bid, bidder_id AS leader_id, bid_id, placed_at
FROM {{classify_bids}}
WHERE outcome IN ('lead', 'buy_now')
QUALIFY amount = max(amount) OVER (PARTITION BY item_id)
