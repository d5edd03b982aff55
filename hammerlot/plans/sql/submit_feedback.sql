WITH checked AS (
    SELECT r.*, buyer_id, seller_id,
           CASE WHEN request_id IN (SELECT feedback_id FROM feedback) THEN 'already_stored'
                WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN author_id IS NULL OR author_id NOT IN (buyer_id, seller_id) THEN 'not_a_party'
                WHEN finalized_at IS NULL OR finalized_at > requested_at THEN 'not_completed'
                WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
                WHEN EXISTS (SELECT 1 FROM feedback f
                             WHERE f.order_id = r.order_id AND f.author_id = r.author_id)
                    THEN 'duplicate'
           END AS fault
    FROM (SELECT DISTINCT * FROM feedback_requests WHERE requested_at <= :as_of) r
    LEFT JOIN {{fulfill_orders}} o ON o.order_id = r.order_id
), judged AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                   WHEN row_number() OVER (
                       PARTITION BY order_id, author_id, fault
                       ORDER BY requested_at, request_id) > 1
                       THEN 'duplicate'
                   ELSE 'accepted'
              END AS status
    FROM checked
)
SELECT request_id, order_id, author_id, rating, status,
       CASE WHEN status = 'accepted' THEN if(author_id = buyer_id, seller_id, buyer_id) END
           AS target_id,
       CASE WHEN status = 'accepted' THEN if(author_id = buyer_id, 'seller', 'buyer') END
           AS target_role
FROM judged
