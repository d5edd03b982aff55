WITH baskets AS (
    SELECT DISTINCT bidder_id, category_id
    FROM bids JOIN listings USING (item_id)
    WHERE bidder_id IS NOT NULL
), given AS (
    SELECT bidder_id, [category_id] AS ids FROM baskets
    UNION ALL
    SELECT bidder_id, [a.category_id, b.category_id]
    FROM baskets a JOIN baskets b USING (bidder_id)
    WHERE a.category_id < b.category_id
), rules AS (
    SELECT ids, category_id, count(*) AS n_bidders,
           (SELECT count(DISTINCT bidder_id) FROM baskets) AS n_baskets
    FROM given JOIN baskets USING (bidder_id)
    WHERE NOT list_contains(ids, category_id)
    GROUP BY ids, category_id
)
SELECT array_to_string(ids, ',') AS given_ids, category_id AS then_category_id, n_bidders,
       n_bidders / n_given AS confidence, confidence / (n_then / n_baskets) AS lift
FROM rules
JOIN (SELECT ids, count(*) AS n_given FROM given GROUP BY ALL) USING (ids)
JOIN (SELECT category_id, count(*) AS n_then FROM baskets GROUP BY ALL) USING (category_id)
WHERE 100 * n_bidders >= n_baskets AND 2 * n_bidders >= n_given
