WITH days AS (
    SELECT unnest(generate_series(date_trunc('year', :as_of)::TIMESTAMP, :as_of, INTERVAL 1 DAY))
               AS d
), running AS (
    SELECT d, category_id, l.item_id, max(amount) AS max_bid,
           count(*) FILTER (WHERE outcome = 'buy_now') AS n_bought
    FROM days JOIN listings l ON d BETWEEN listed_at AND closed_at
    LEFT JOIN (SELECT * FROM {{classify_bids}} WHERE outcome IN ('lead', 'buy_now')) b
        ON b.item_id = l.item_id AND placed_at <= d
    GROUP BY ALL
)
SELECT category_id, d::DATE AS as_of_date, count(item_id) AS n_open,
       count(max_bid) AS n_with_leader,
       coalesce(sum(max_bid), 0)::DECIMAL(28, 2) AS standing_value
FROM (SELECT category_id, unnest((SELECT list(d) FROM days)) AS d FROM categories)
LEFT JOIN (SELECT * FROM running WHERE n_bought = 0) USING (category_id, d)
GROUP BY ALL
