WITH sales AS (
    SELECT o.*, category_id, state, date_trunc('month', created_at)::DATE AS month_start
    FROM {{settle_auctions}} o JOIN {{close_auctions}} USING (item_id)
)
SELECT ['category_month', 'category', 'month', 'total'][grouping(category_id, month_start) + 1]
           AS level,
       category_id, month_start, count(*) AS n_orders,
       count(*) FILTER (WHERE state = 'sold_buy_now') AS n_buy_now,
       count(DISTINCT buyer_id) AS n_buyers, count(DISTINCT seller_id) AS n_sellers,
       sum(price)::DECIMAL(28, 2) AS revenue,
       list_sort(list(price))[(count(*) + 1) // 2] AS median_price
FROM sales
GROUP BY CUBE (category_id, month_start)
HAVING count(*) > 0
