WITH all_users AS (
    SELECT user_id FROM users
    UNION ALL SELECT user_id FROM {{create_users}} WHERE status = 'accepted'
), all_listings AS (
    SELECT * FROM listings
    UNION ALL
    SELECT DISTINCT request_id, seller_id, category_id, title, starting_price, buy_now_price,
           requested_at, closed_at
    FROM item_requests
    WHERE request_id IN (SELECT item_id FROM {{add_items}})
), rebuilt_items AS (
    WITH users AS (FROM all_users), listings AS (FROM all_listings) FROM {{close_auctions}}
), rebuilt_orders AS (
    WITH users AS (FROM all_users), listings AS (FROM all_listings) FROM {{fulfill_orders}}
), summary (table_name, n_rows, total_amount) AS (
    SELECT 'bids', count(*), sum(amount) FROM (SELECT DISTINCT * FROM bids)
    UNION ALL SELECT 'items', count(*), sum(max_bid) FROM rebuilt_items
    UNION ALL SELECT 'auction_orders', count(*), sum(price) FROM rebuilt_orders
    UNION ALL SELECT 'shipping_details', count(confirmed_at), NULL FROM rebuilt_orders
    UNION ALL SELECT 'users', count(*), NULL FROM all_users
    UNION ALL SELECT 'registration_info', count(*), NULL FROM all_users
    UNION ALL SELECT 'categories', count(*), NULL FROM categories
    UNION ALL SELECT 'wishlist', count(*), NULL FROM (SELECT DISTINCT * FROM wishlist)
    UNION ALL SELECT 'reports', count(report_id), NULL FROM {{create_reports}}
    UNION ALL SELECT 'feedback', count(target_id) + (SELECT count(*) FROM feedback), NULL
              FROM {{submit_feedback}}
)
SELECT table_name, n_rows, total_amount::DECIMAL(28, 2) AS total_amount FROM summary
