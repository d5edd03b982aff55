WITH sales AS (
    SELECT *, count(*) OVER (PARTITION BY seller_id, buyer_id) AS together FROM {{fulfill_orders}}
), sellers AS (
    SELECT i.seller_id, count(*) AS n_listed, count(*) FILTER (WHERE state = 'open') AS n_open,
           count(*) FILTER (WHERE state = 'unsold') AS n_unsold, count(order_id) AS n_sold,
           count(finalized_at) AS n_finalized, coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
           count(DISTINCT buyer_id) AS n_buyers,
           count(DISTINCT buyer_id) FILTER (WHERE together >= 2) AS n_repeat_buyers
    FROM {{close_auctions}} i LEFT JOIN sales ON order_id = item_id
    GROUP BY ALL
)
SELECT sellers.*, n_sold / nullif(n_sold + n_unsold, 0) AS sell_through, avg_rating,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM sellers LEFT JOIN {{seller_rating_lookup}} ON user_id = seller_id
