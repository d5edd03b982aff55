WITH members AS (
    SELECT *, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM users
), actions (user_id, acted_at, is_bid) AS (
    SELECT bidder_id, placed_at, true FROM bids
    UNION ALL SELECT seller_id, listed_at, false FROM listings
)
SELECT cohort_month, date_trunc('month', acted_at)::DATE AS active_month,
       date_diff('month', cohort_month, acted_at)::INT AS months_since, cohort_size,
       count(DISTINCT user_id) FILTER (WHERE is_bid) AS n_bidders,
       count(DISTINCT user_id) FILTER (WHERE NOT is_bid) AS n_sellers,
       count(DISTINCT user_id) AS n_active, n_active / cohort_size AS retention
FROM members JOIN actions USING (user_id)
WHERE acted_at >= created_at
GROUP BY cohort_month, active_month, months_since, cohort_size
