SELECT n.item_id,
       CASE WHEN o.item_id IS NULL THEN 'listed'
            WHEN o.state <> n.state THEN 'ended'
            ELSE 'raised'
       END AS change,
       o.state AS old_state, o.max_bid AS old_max_bid, n.state, n.max_bid, n.leader_id
FROM {{close_auctions}} n
LEFT JOIN {{close_auctions 7 days earlier}} o ON o.item_id = n.item_id
WHERE o.state IS DISTINCT FROM n.state
   OR o.max_bid IS DISTINCT FROM n.max_bid
   OR o.leader_id IS DISTINCT FROM n.leader_id
