WITH judged AS (
    SELECT *, CASE WHEN request_id IN (SELECT item_id FROM listings) THEN 'already_stored'
                   WHEN seller_id IS NULL OR seller_id NOT IN (SELECT user_id FROM users)
                       THEN 'unknown_seller'
                   WHEN category_id IS NULL
                     OR category_id NOT IN (SELECT category_id FROM categories)
                       THEN 'unknown_category'
                   WHEN NOT regexp_matches(coalesce(title, ''), '[^ \t\r\n]') THEN 'missing_field'
                   WHEN starting_price IS NULL OR starting_price <= 0
                     OR buy_now_price <= starting_price
                       THEN 'bad_price'
                   WHEN closed_at IS NULL OR closed_at <= requested_at THEN 'bad_deadline'
                   ELSE 'accepted'
              END AS status
    FROM (SELECT DISTINCT * FROM item_requests)
)
SELECT request_id, seller_id, status,
       CASE WHEN status = 'accepted' THEN request_id END AS item_id,
       CASE WHEN status = 'accepted' THEN requested_at END AS listed_at
FROM judged
