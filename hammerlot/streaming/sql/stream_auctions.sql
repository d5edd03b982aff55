WITH bids AS {{on_time_bids}}, happenings AS (
    SELECT item_id, 'lead' AS kind, bidder_id AS user_id, amount AS price,
           placed_at AS event_at, bid_id
    FROM {{classify_bids}}
    WHERE outcome = 'lead'
    UNION ALL
    SELECT item_id, state, buyer_id, price, ended_at, NULL
    FROM {{close_auctions}} LEFT JOIN {{settle_auctions}} USING (item_id)
    WHERE state <> 'open'
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY kind <> 'lead', event_at, bid_id) AS seq,
       kind, user_id, price, event_at
FROM happenings
