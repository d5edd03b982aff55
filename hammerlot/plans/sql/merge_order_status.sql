-- For every month, each order's steps given all events received by its end.
WITH known AS (
    SELECT batch_month, e.*
    FROM (SELECT DISTINCT date_trunc('month', received_at)::DATE AS batch_month FROM order_events)
    JOIN order_events e ON date_trunc('month', received_at) <= batch_month
    WHERE event_at <= :as_of
), confirmed AS (
    SELECT batch_month, order_id, min(event_at) AS confirmed_at
    FROM known JOIN {{settle_auctions}} USING (order_id)
    WHERE kind = 'order_confirmed' AND event_at >= created_at
    GROUP BY ALL
), stepped AS (
    SELECT batch_month, order_id, confirmed_at,
           min(event_at) FILTER (WHERE kind = 'shipping_confirmed' AND event_at >= confirmed_at)
               AS finalized_at
    FROM confirmed JOIN known USING (batch_month, order_id)
    GROUP BY ALL
), stated AS (
    SELECT *, if(finalized_at IS NULL, 'confirmed', 'finalized') AS status FROM stepped
)
SELECT batch_month, order_id, lag(status, 1, 'created') OVER history AS old_status,
       status, confirmed_at, finalized_at
FROM stated
WINDOW history AS (PARTITION BY order_id ORDER BY batch_month)
QUALIFY confirmed_at IS DISTINCT FROM lag(confirmed_at) OVER history
     OR finalized_at IS DISTINCT FROM lag(finalized_at) OVER history
