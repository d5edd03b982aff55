SELECT order_id, buyer_id, seller_id, price, finalized_at
FROM {{fulfill_orders}}
WHERE status = 'finalized'
