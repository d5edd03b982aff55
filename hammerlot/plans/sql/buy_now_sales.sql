SELECT item_id, bid_id, bidder_id AS buyer_id, amount AS offer, buy_now_price AS price,
       placed_at AS ended_at
FROM {{classify_bids}} JOIN listings USING (item_id)
WHERE outcome = 'buy_now'
