SELECT item_id,
       time_bucket(INTERVAL 15 MINUTE, placed_at) - INTERVAL 15 MINUTE * quarters AS window_start,
       count(*) AS n_bids, count(DISTINCT bidder_id) AS n_bidders, max(amount) AS max_amount
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters FROM {{on_time_bids}})
WHERE item_id IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
