SELECT item_id, row_number() OVER item AS version, bid_id, bidder_id AS leader_id, amount,
       (amount - coalesce(lag(amount) OVER item, starting_price))::DECIMAL(18, 2) AS raised_by,
       placed_at AS valid_from, coalesce(lead(placed_at) OVER item, ended_at) AS valid_to
FROM {{classify_bids}}
JOIN listings USING (item_id)
JOIN {{close_auctions}} USING (item_id)
WHERE outcome IN ('lead', 'buy_now')
WINDOW item AS (PARTITION BY item_id ORDER BY placed_at, bid_id)
