WITH pairs AS (
    SELECT seller_id, bidder_id, count(DISTINCT item_id) AS n_led,
           count(DISTINCT item_id) FILTER (WHERE leader_id = bidder_id) AS n_won
    FROM {{classify_bids}} JOIN {{close_auctions}} USING (item_id)
    WHERE outcome IN ('lead', 'buy_now') AND state <> 'open'
    GROUP BY ALL
)
SELECT *, n_led / n_led_anywhere AS focus
FROM (SELECT *, (sum(n_led) OVER (PARTITION BY bidder_id))::BIGINT AS n_led_anywhere FROM pairs)
WHERE n_led >= 3 AND focus >= 0.5 AND 2 * n_won <= n_led
