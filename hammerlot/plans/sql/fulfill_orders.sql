WITH confirmed AS (
    SELECT o.*, (SELECT min(event_at) FROM order_events e
                 WHERE e.order_id = o.order_id AND kind = 'order_confirmed'
                   AND event_at BETWEEN o.created_at AND :as_of) AS confirmed_at
    FROM {{settle_auctions}} o
), finalized AS (
    SELECT o.*, (SELECT min(event_at) FROM order_events e
                 WHERE e.order_id = o.order_id AND kind = 'shipping_confirmed'
                   AND event_at BETWEEN o.confirmed_at AND :as_of) AS finalized_at
    FROM confirmed o
)
SELECT order_id, buyer_id, seller_id, price, created_at,
       CASE WHEN finalized_at IS NOT NULL THEN 'finalized'
            WHEN confirmed_at IS NOT NULL THEN 'confirmed'
            ELSE 'created'
       END AS status,
       confirmed_at, finalized_at
FROM finalized
