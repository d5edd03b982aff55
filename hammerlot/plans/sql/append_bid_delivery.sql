SELECT placed_at::DATE AS placed_date, count(*) AS n_bids, count(DISTINCT item_id) AS n_items,
       sum(amount)::DECIMAL(28, 2) AS total_amount,
       count(*) FILTER (WHERE received_at::DATE > placed_at::DATE) AS n_received_later
FROM (SELECT DISTINCT * FROM bids)
GROUP BY ALL
