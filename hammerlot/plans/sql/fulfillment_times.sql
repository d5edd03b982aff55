WITH spans AS (
    SELECT seller_id, (epoch_us(confirmed_at) - epoch_us(created_at)) / 3600000000 AS to_confirm,
           (epoch_us(finalized_at) - epoch_us(confirmed_at)) / 3600000000 AS to_ship
    FROM {{fulfill_orders}}
    WHERE status = 'finalized'
)
SELECT seller_id, count(*) AS n_orders, quantile_cont(to_confirm, 0.5) AS median_confirm_hours,
       quantile_cont(to_ship, 0.5) AS median_ship_hours,
       quantile_cont(to_ship, 0.9) AS p90_ship_hours,
       count(*) FILTER (WHERE to_ship > 72) AS n_slow
FROM spans
GROUP BY ALL
