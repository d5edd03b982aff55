SELECT category_id,
       CASE WHEN closed_at <= placed_at + INTERVAL 60 SECOND THEN 'last_minute'
            WHEN closed_at <= placed_at + INTERVAL 600 SECOND THEN 'last_ten_minutes'
            WHEN closed_at <= placed_at + INTERVAL 1 HOUR THEN 'last_hour'
            WHEN closed_at <= placed_at + INTERVAL 24 HOUR THEN 'last_day'
            ELSE 'earlier'
       END AS phase,
       count(*) AS n_bids, count(DISTINCT bidder_id) AS n_bidders,
       count(*) FILTER (WHERE outcome = 'lead') AS n_leads,
       count(*) FILTER (WHERE outcome = 'lead' AND amount = max_bid) AS n_wins,
       n_wins / n_bids AS win_rate
FROM {{classify_bids}} JOIN {{close_auctions}} USING (item_id)
WHERE outcome IN ('lead', 'too_low') AND state = 'sold_at_deadline'
GROUP BY category_id, phase
