WITH answers AS (
    SELECT a.*, p.feedback_id AS provoked_by
    FROM feedback a JOIN feedback p
        ON p.order_id = a.order_id AND p.author_id = a.target_id AND p.target_id = a.author_id
    WHERE a.rating <= 2 AND p.rating <= 2
      AND p.created_at < a.created_at AND a.created_at <= p.created_at + INTERVAL 168 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY a.feedback_id ORDER BY p.created_at DESC, p.feedback_id DESC) = 1
), means AS (
    SELECT target_id, target_role, avg(rating) AS avg_with,
           avg(rating) FILTER (WHERE feedback_id NOT IN (SELECT feedback_id FROM answers))
               AS avg_without
    FROM feedback
    GROUP BY ALL
)
SELECT feedback_id, order_id, author_id, target_id, rating, provoked_by, avg_with, avg_without
FROM answers JOIN means USING (target_id, target_role)
