WITH watches AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_watchers
    FROM (SELECT DISTINCT user_id, item_id FROM wishlist JOIN listings USING (item_id))
), pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, a.n_watchers + b.n_watchers AS n_both,
           count(*) AS n_common
    FROM watches a JOIN watches b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY n_common DESC, other_item_id)::INT
           AS position,
       other_item_id, n_common, n_common / (n_both - n_common) AS similarity
FROM pairs
WHERE n_common >= 2
QUALIFY position <= 5
