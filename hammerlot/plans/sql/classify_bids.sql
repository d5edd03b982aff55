WITH screened AS (
    SELECT b.bid_id, b.item_id, b.bidder_id, b.amount, b.placed_at,
           l.starting_price, l.buy_now_price,
           CASE WHEN l.item_id IS NULL THEN 'unknown_item'
                WHEN u.user_id IS NULL THEN 'unknown_bidder'
                WHEN b.amount IS NULL OR b.amount <= 0 THEN 'bad_amount'
                WHEN b.bidder_id = l.seller_id THEN 'self_bid'
                WHEN b.placed_at < l.listed_at THEN 'before_open'
                WHEN b.placed_at > l.closed_at THEN 'after_deadline'
           END AS fault
    FROM (SELECT DISTINCT * FROM bids WHERE placed_at <= :as_of) b
    LEFT JOIN (SELECT * FROM listings WHERE listed_at <= :as_of) l ON l.item_id = b.item_id
    LEFT JOIN users u ON u.user_id = b.bidder_id
), contested AS (
    SELECT *, max(CASE WHEN fault IS NULL AND amount > starting_price THEN amount END) OVER (
        PARTITION BY item_id ORDER BY placed_at, bid_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS to_beat
    FROM screened
), judged AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                   WHEN to_beat >= buy_now_price THEN 'after_buy_now'
                   WHEN amount <= starting_price OR amount <= to_beat THEN 'too_low'
                   WHEN amount >= buy_now_price THEN 'buy_now'
                   ELSE 'lead'
              END AS outcome
    FROM contested
)
SELECT bid_id, item_id, bidder_id, amount, placed_at,
       CASE WHEN outcome IN ('too_low', 'buy_now', 'lead') THEN to_beat END AS prior_max, outcome
FROM judged
