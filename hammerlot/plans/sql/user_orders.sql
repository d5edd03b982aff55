WITH sides AS (
    SELECT order_id, unnest(['buyer', 'seller']) AS role,
           unnest([buyer_id, o.seller_id]) AS user_id,
           unnest([o.seller_id, buyer_id]) AS other_user_id,
           title, price, created_at, status, finalized_at
    FROM {{fulfill_orders}} o JOIN listings ON item_id = order_id
)
SELECT * FROM sides WHERE user_id IN (SELECT user_id FROM users)
