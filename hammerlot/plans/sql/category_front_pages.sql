WITH bidders AS (
    SELECT item_id, count(DISTINCT bidder_id) AS n
    FROM {{classify_bids}}
    WHERE outcome IN ('lead', 'too_low')
    GROUP BY ALL
), demand AS (
    SELECT category_id, item_id, coalesce(bidders.n, 0) AS n_bidders,
           (SELECT count(DISTINCT user_id) FROM wishlist w WHERE w.item_id = i.item_id)
               AS n_watchers,
           coalesce(max_bid, starting_price) AS current_price, closed_at
    FROM {{available_items}} i
    JOIN categories USING (category_id)
    LEFT JOIN bidders USING (item_id)
)
SELECT category_id,
       row_number() OVER (PARTITION BY category_id
                          ORDER BY n_bidders DESC, n_watchers DESC, closed_at, item_id)::INT
           AS position,
       item_id, n_bidders, n_watchers, current_price, closed_at
FROM demand
QUALIFY position <= 10
