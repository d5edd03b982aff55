WITH stages AS (
    SELECT category_id, date_trunc('month', listed_at)::DATE AS month_start,
           order_id, confirmed_at, finalized_at,
           item_id IN (SELECT item_id FROM {{classify_bids}}
                       WHERE outcome IN ('too_low', 'lead', 'buy_now')) AS bid_on,
           EXISTS (SELECT 1 FROM feedback f WHERE f.order_id = o.order_id AND author_id = buyer_id
                   AND f.created_at <= :as_of) AS rated
    FROM {{close_auctions}} LEFT JOIN {{fulfill_orders}} o ON order_id = item_id
    WHERE state <> 'open'
)
SELECT category_id, month_start, count(*) AS n_ended, count(*) FILTER (WHERE bid_on) AS n_bid_on,
       count(order_id) AS n_sold, count(confirmed_at) AS n_confirmed,
       count(finalized_at) AS n_finalized, count(finalized_at) FILTER (WHERE rated) AS n_rated
FROM stages
GROUP BY ALL
