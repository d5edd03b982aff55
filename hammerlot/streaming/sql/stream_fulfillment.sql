WITH order_events AS (
    SELECT * FROM order_events WHERE received_at <= event_at + INTERVAL 10 MINUTE
), steps AS (
    SELECT order_id, unnest(['shipment_created', 'order_finalized']) AS step, buyer_id, seller_id,
           unnest([confirmed_at, finalized_at]) AS step_at
    FROM {{fulfill_orders}}
)
SELECT * FROM steps WHERE step_at IS NOT NULL
