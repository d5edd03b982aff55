WITH RECURSIVE edges AS (
    SELECT author_id, target_id, count(*) / sum(count(*)) OVER (PARTITION BY author_id) AS share
    FROM feedback
    WHERE rating >= 4 AND author_id <> target_id
    GROUP BY author_id, target_id
), nodes AS (
    SELECT user_id, count(*) OVER () AS n,
           user_id NOT IN (SELECT author_id FROM edges) AS is_dead_end
    FROM (SELECT author_id AS user_id FROM edges UNION SELECT target_id FROM edges)
), scores (iteration, user_id, trust) AS (
    SELECT 0, user_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, user_id,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(is_dead_end, trust, 0)) OVER () / n)
    FROM scores JOIN nodes USING (user_id)
    LEFT JOIN (SELECT target_id, sum(trust * share) AS inflow
               FROM scores JOIN edges ON author_id = user_id GROUP BY target_id)
        ON target_id = user_id
    WHERE iteration < 20
)
SELECT user_id, trust, (SELECT count(*) FROM edges WHERE target_id = user_id) AS n_endorsers
FROM scores
WHERE iteration = 20
