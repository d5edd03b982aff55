SELECT user_id, item_id, title, l.seller_id, starting_price, buy_now_price, l.closed_at,
       max_bid, availability, state
FROM (SELECT DISTINCT * FROM wishlist)
JOIN users USING (user_id)
JOIN listings l USING (item_id)
JOIN {{close_auctions}} USING (item_id)
