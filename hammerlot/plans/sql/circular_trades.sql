WITH legs AS (
    SELECT seller_id, buyer_id, count(*) AS n, sum(price) AS paid
    FROM {{settle_auctions}}
    GROUP BY ALL
)
SELECT a.seller_id AS first_id, b.seller_id AS second_id, c.seller_id AS third_id,
       a.n + b.n + c.n AS n_orders, (a.paid + b.paid + c.paid)::DECIMAL(28, 2) AS total_price,
       least(a.paid, b.paid, c.paid)::DECIMAL(28, 2) AS round_trip
FROM legs a
JOIN legs b ON b.seller_id = a.buyer_id
JOIN legs c ON c.seller_id = b.buyer_id AND c.buyer_id = a.seller_id
WHERE a.seller_id < b.seller_id AND a.seller_id < c.seller_id
