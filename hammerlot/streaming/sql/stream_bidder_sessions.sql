WITH gaps AS (
    SELECT *, placed_at > lag(placed_at) OVER (PARTITION BY bidder_id ORDER BY placed_at)
                          + INTERVAL 30 MINUTE AS follows_gap
    FROM {{on_time_bids}}
    WHERE bidder_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE follows_gap) OVER (PARTITION BY bidder_id ORDER BY placed_at)
                  AS session_number
    FROM gaps
)
SELECT bidder_id, min(placed_at) AS started_at, max(placed_at) AS ended_at, count(*) AS n_bids,
       count(DISTINCT item_id) AS n_items
FROM numbered
GROUP BY bidder_id, session_number
