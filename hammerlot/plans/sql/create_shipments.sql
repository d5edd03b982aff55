SELECT order_id AS orderid, confirmed_at AS created_at
FROM {{fulfill_orders}}
WHERE status <> 'created'
