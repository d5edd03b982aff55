SELECT user_id, count(rating) AS n_ratings, avg(rating) AS avg_rating
FROM (SELECT DISTINCT bidder_id AS user_id FROM bids WHERE bidder_id IS NOT NULL)
LEFT JOIN feedback ON target_id = user_id AND target_role = 'buyer'
GROUP BY ALL
