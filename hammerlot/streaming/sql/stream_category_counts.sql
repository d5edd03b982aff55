SELECT category_id, category_name, count(item_id) AS n_listed,
       count(*) FILTER (WHERE state IN ('sold_buy_now', 'sold_at_deadline')) AS n_sold,
       count(*) FILTER (WHERE state = 'unsold') AS n_unsold,
       count(*) FILTER (WHERE state = 'open') AS n_available
FROM categories LEFT JOIN {{close_auctions}} USING (category_id)
GROUP BY ALL
