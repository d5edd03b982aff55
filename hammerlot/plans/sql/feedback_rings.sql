WITH RECURSIVE praise AS (
    SELECT author_id AS a, target_id AS b FROM feedback
    WHERE rating = 5 AND author_id <> target_id
    GROUP BY ALL
    HAVING count(DISTINCT order_id) >= 2
), links AS (
    SELECT a, b FROM praise INTERSECT SELECT b, a FROM praise
), reach (user_id, other) AS (
    SELECT a, a FROM links UNION SELECT user_id, b FROM reach JOIN links ON a = other
), members AS (
    SELECT user_id, min(other) AS ring_id, count(*) AS ring_size,
           (SELECT count(*) FROM links WHERE a = user_id) AS n_links
    FROM reach
    GROUP BY user_id
)
SELECT user_id, ring_id, ring_size,
       (sum(n_links) OVER (PARTITION BY ring_id) // 2)::BIGINT AS ring_links, n_links
FROM members
WHERE ring_size >= 3
