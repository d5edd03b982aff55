WITH sides AS (
    SELECT order_id, unnest([buyer_id, seller_id]) AS author_id,
           unnest([seller_id, buyer_id]) AS target_id, unnest(['seller', 'buyer']) AS target_role,
           ((epoch_us(:as_of) - epoch_us(finalized_at)) // 86400000000)::INT AS days_waiting
    FROM {{fulfill_orders}}
    WHERE status = 'finalized'
), given AS (
    SELECT * FROM feedback WHERE created_at <= :as_of
)
SELECT *, EXISTS (SELECT 1 FROM given g WHERE g.order_id = s.order_id AND g.author_id = s.target_id)
              AS other_has_rated
FROM sides s
WHERE NOT EXISTS (SELECT 1 FROM given g WHERE g.order_id = s.order_id AND g.author_id = s.author_id)
