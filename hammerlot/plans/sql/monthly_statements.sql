WITH sides AS (
    SELECT unnest([buyer_id, seller_id]) AS user_id, unnest([true, false]) AS buys, *
    FROM {{fulfill_orders}}
), months AS (
    SELECT user_id, date_trunc('month', created_at)::DATE AS month_start,
           count(*) FILTER (WHERE buys) AS n_bought,
           sum(if(buys, price, 0))::DECIMAL(28, 2) AS spent,
           sum(if(buys AND status = 'created', price, 0))::DECIMAL(28, 2) AS unconfirmed,
           count(*) FILTER (WHERE NOT buys) AS n_sold,
           sum(if(buys, 0, price))::DECIMAL(28, 2) AS earned
    FROM sides
    GROUP BY ALL
)
SELECT *, (sum(earned - spent) OVER (PARTITION BY user_id ORDER BY month_start))::DECIMAL(28, 2)
              AS balance
FROM months
