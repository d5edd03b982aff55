SELECT user_id, count(rating) AS n_ratings, avg(rating) AS avg_rating
FROM (SELECT DISTINCT seller_id AS user_id FROM listings)
LEFT JOIN feedback ON target_id = user_id AND target_role = 'seller'
GROUP BY ALL
