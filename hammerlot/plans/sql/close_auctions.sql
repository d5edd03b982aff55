WITH tops AS (
    SELECT item_id, max(amount) AS max_bid, arg_max(bidder_id, amount) AS leader_id,
           max(placed_at) FILTER (WHERE outcome = 'buy_now') AS bought_at
    FROM {{classify_bids}}
    WHERE outcome IN ('lead', 'buy_now')
    GROUP BY item_id
), stated AS (
    SELECT *, CASE WHEN bought_at IS NOT NULL THEN 'sold_buy_now'
                   WHEN closed_at >= :as_of THEN 'open'
                   WHEN leader_id IS NOT NULL THEN 'sold_at_deadline'
                   ELSE 'unsold'
              END AS state
    FROM listings LEFT JOIN tops USING (item_id)
    WHERE listed_at <= :as_of
)
SELECT item_id, seller_id, category_id, listed_at, closed_at, max_bid, leader_id,
       (state = 'open')::INT AS availability, state,
       CASE WHEN state <> 'open' THEN coalesce(bought_at, closed_at) END AS ended_at
FROM stated
