-- For every month, the winner among all bids received by its end.
WITH months AS (
    SELECT DISTINCT date_trunc('month', received_at)::DATE AS batch_month FROM bids
), winners AS (
    SELECT batch_month, item_id, amount AS max_bid, bidder_id AS leader_id
    FROM bids JOIN listings USING (item_id)
    JOIN months ON date_trunc('month', received_at) <= batch_month
    WHERE bidder_id IN (SELECT user_id FROM users) AND bidder_id <> seller_id
      AND amount > 0 AND amount > starting_price
      AND placed_at BETWEEN listed_at AND least(closed_at, :as_of)
    QUALIFY row_number() OVER (
        PARTITION BY batch_month, item_id
        ORDER BY if(amount >= buy_now_price, NULL, amount) DESC NULLS FIRST, placed_at, bid_id) = 1
), compared AS (
    SELECT *, lag(max_bid) OVER item AS old_max_bid, lag(leader_id) OVER item AS old_leader_id
    FROM winners
    WINDOW item AS (PARTITION BY item_id ORDER BY batch_month)
)
SELECT batch_month, item_id, if(old_max_bid IS NULL, 'insert', 'update') AS action,
       max_bid, leader_id, old_max_bid
FROM compared
WHERE max_bid IS DISTINCT FROM old_max_bid OR leader_id IS DISTINCT FROM old_leader_id
