SELECT l.*, max_bid, leader_id
FROM listings l JOIN {{close_auctions}} USING (item_id)
WHERE availability = 1
