SELECT user_id, username, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM users JOIN feedback ON target_id = user_id
WHERE target_role = 'buyer'
GROUP BY ALL
