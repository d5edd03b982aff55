SELECT order_id, buyer_id, seller_id, price, status, created_at AS order_created_at,
       CASE WHEN status <> 'created' THEN order_id END AS orderid,
       confirmed_at AS shipping_created_at, finalized_at AS shipping_confirmed_at
FROM {{fulfill_orders}}
