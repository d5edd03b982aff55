SELECT item_id AS order_id, item_id, leader_id AS buyer_id, i.seller_id,
       CASE WHEN state = 'sold_buy_now' THEN buy_now_price ELSE max_bid END AS price,
       ended_at AS created_at
FROM {{close_auctions}} i JOIN listings USING (item_id)
WHERE state IN ('sold_buy_now', 'sold_at_deadline')
