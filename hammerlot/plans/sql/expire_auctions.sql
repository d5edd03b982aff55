-- An item expires in the first daily run that sees it overdue. Only the last four are reported.
WITH runs AS (
    SELECT :as_of - INTERVAL 1 DAY * unnest([0, 1, 2, 3, 4]) AS run_time
)
SELECT item_id, closed_at, min(run_time) AS run_at, availability, state,
       leader_id AS buyer_id, max_bid AS price
FROM {{close_auctions}} JOIN runs ON closed_at < run_time AND listed_at <= run_time
WHERE state IN ('sold_at_deadline', 'unsold')
GROUP BY ALL
HAVING run_at > :as_of - INTERVAL 4 DAY
