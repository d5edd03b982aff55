SELECT target_id AS user_id, target_role,
       count(*) FILTER (WHERE NOT is_new) AS n_before,
       avg(rating) FILTER (WHERE NOT is_new) AS avg_before,
       count(*) AS n_after, avg(rating) AS avg_after
FROM (
    SELECT target_id, target_role, rating, false AS is_new FROM feedback
    UNION ALL
    SELECT target_id, target_role, rating, true FROM {{submit_feedback}} WHERE status = 'accepted'
)
GROUP BY target_id, target_role
HAVING bool_or(is_new)
