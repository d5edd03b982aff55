WITH provisional AS (
    WITH bids AS {{on_time_bids}} FROM {{settle_auctions}}
)
SELECT f.order_id,
       CASE WHEN p.order_id IS NULL THEN 'new_order'
            WHEN p.buyer_id <> f.buyer_id THEN 'new_buyer'
            WHEN p.price <> f.price THEN 'new_price'
            WHEN p.created_at <> f.created_at THEN 'new_time'
       END AS change,
       p.buyer_id AS old_buyer_id, p.price AS old_price, f.buyer_id, f.price, f.created_at
FROM {{settle_auctions}} f LEFT JOIN provisional p ON p.order_id = f.order_id
WHERE change IS NOT NULL
