WITH leads AS (
    SELECT *, row_number() OVER item AS place,
           lag(bidder_id) OVER item AS loser_id, lag(amount) OVER item AS lost_amount
    FROM {{classify_bids}}
    WHERE outcome IN ('lead', 'buy_now')
    WINDOW item AS (PARTITION BY item_id ORDER BY placed_at, bid_id)
)
SELECT l.bid_id, l.item_id, l.loser_id AS user_id, l.lost_amount, l.bidder_id AS new_leader_id,
       l.amount, l.placed_at AS outbid_at, l.outcome = 'buy_now' AS by_buy_now,
       back.placed_at AS regained_at
FROM (SELECT * FROM leads WHERE loser_id <> bidder_id) l
ASOF LEFT JOIN leads back
    ON back.item_id = l.item_id AND back.bidder_id = l.loser_id AND l.place < back.place
