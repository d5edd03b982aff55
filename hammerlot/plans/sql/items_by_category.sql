SELECT item_id, category_name, category_id, title, seller_id, starting_price, buy_now_price,
       closed_at, max_bid
FROM {{available_items}} JOIN categories USING (category_id)
