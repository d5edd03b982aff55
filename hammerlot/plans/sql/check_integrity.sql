WITH checks (table_name, column_name, rule, parent) AS (
    VALUES ('users', 'username', 'unique', NULL),
           ('categories', 'category_name', 'unique', NULL),
           ('bids', 'bid_id', 'unique', NULL),
           ('order_events', 'event_id', 'unique', NULL),
           ('listings', 'seller_id', 'reference', 'users'),
           ('bids', 'bidder_id', 'reference', 'users'),
           ('wishlist', 'user_id', 'reference', 'users'),
           ('feedback', 'author_id', 'reference', 'users'),
           ('feedback', 'target_id', 'reference', 'users'),
           ('listings', 'category_id', 'reference', 'categories'),
           ('bids', 'item_id', 'reference', 'listings'),
           ('wishlist', 'item_id', 'reference', 'listings'),
           ('order_events', 'order_id', 'reference', 'listings'),
           ('feedback', 'order_id', 'reference', 'listings'),
           ('feedback', 'rating', 'range', NULL)
), cells (table_name, column_name, value) AS (
    SELECT 'users', 'username', username FROM users
    UNION ALL SELECT 'categories', 'category_name', category_name FROM categories
    UNION ALL SELECT 'listings', unnest(['seller_id', 'category_id']),
                     unnest([seller_id, category_id])::VARCHAR FROM listings
    UNION ALL SELECT 'bids', unnest(['bid_id', 'bidder_id', 'item_id']),
                     unnest([bid_id, bidder_id, item_id])::VARCHAR FROM bids
    UNION ALL SELECT 'wishlist', unnest(['user_id', 'item_id']),
                     unnest([user_id, item_id])::VARCHAR FROM wishlist
    UNION ALL SELECT 'order_events', unnest(['event_id', 'order_id']),
                     unnest([event_id, order_id])::VARCHAR FROM order_events
    UNION ALL SELECT 'feedback', unnest(['author_id', 'target_id', 'order_id', 'rating']),
                     unnest([author_id, target_id, order_id, rating])::VARCHAR FROM feedback
), ids (parent, id) AS (
    SELECT 'users', user_id::VARCHAR FROM users
    UNION ALL SELECT 'categories', category_id::VARCHAR FROM categories
    UNION ALL SELECT 'listings', item_id::VARCHAR FROM listings
), judged AS (
    SELECT table_name, column_name, rule, value, n,
           CASE WHEN value IS NULL THEN 0
                WHEN rule = 'unique' THEN n - 1
                WHEN rule = 'reference' THEN if(id IS NULL, n, 0)
                ELSE if(value IN ('1', '2', '3', '4', '5'), 0, n)
           END AS bad
    FROM checks
    LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
    LEFT JOIN ids ON ids.parent = checks.parent AND id = value
)
SELECT table_name, column_name, rule, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (WHERE value IS NULL), 0)::BIGINT AS n_null,
       sum(bad)::BIGINT AS n_bad, count(*) FILTER (WHERE bad > 0) AS n_bad_values
FROM judged
GROUP BY ALL
