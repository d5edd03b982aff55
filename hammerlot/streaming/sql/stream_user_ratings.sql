SELECT target_id AS user_id, target_role, count(*) AS n_ratings, avg(rating) AS avg_rating,
       last(rating ORDER BY created_at, feedback_id) AS last_rating,
       max(created_at) AS last_rated_at
FROM feedback
WHERE target_role IN ('seller', 'buyer')
GROUP BY ALL
