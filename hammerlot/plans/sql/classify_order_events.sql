WITH judged AS (
    SELECT event_id, e.order_id, kind, event_at,
           CASE WHEN kind IS NULL OR kind NOT IN ('order_confirmed', 'shipping_confirmed')
                    THEN 'unknown_kind'
                WHEN o.order_id IS NULL THEN 'no_order'
                WHEN event_at < created_at THEN 'before_sale'
                WHEN confirmed_at IS NULL OR event_at < confirmed_at THEN 'before_confirmation'
           END AS fault
    FROM (SELECT DISTINCT * FROM order_events WHERE event_at <= :as_of) e
    LEFT JOIN {{fulfill_orders}} o ON o.order_id = e.order_id
)
SELECT event_id, order_id, kind, event_at,
       coalesce(fault, if(row_number() OVER step = 1, 'applied', 'repeat')) AS outcome
FROM judged
WINDOW step AS (PARTITION BY order_id, kind, fault ORDER BY event_at, event_id)
