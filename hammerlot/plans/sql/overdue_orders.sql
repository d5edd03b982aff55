SELECT order_id, status, price, coalesce(confirmed_at, created_at) AS waiting_since,
       if(status = 'created', buyer_id, seller_id) AS waiting_for_id,
       if(status = 'created', bidder_id, NULL) AS runner_up_id,
       if(status = 'created', amount, NULL) AS runner_up_amount
FROM {{fulfill_orders}}
LEFT JOIN (
    SELECT b.* FROM {{classify_bids}} b JOIN listings USING (item_id)
    WHERE outcome IN ('lead', 'too_low') AND amount > starting_price
) ON item_id = order_id AND bidder_id <> buyer_id
WHERE status <> 'finalized' AND waiting_since + INTERVAL 168 HOUR < :as_of
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY amount DESC, placed_at, bid_id) = 1
