WITH trading AS (
    SELECT user_id, count(*) FILTER (WHERE role = 'buyer') AS bought,
           count(*) FILTER (WHERE role = 'seller') AS sold,
           count(*) FILTER (WHERE status <> 'finalized') AS unfinished
    FROM {{user_orders}}
    GROUP BY ALL
)
SELECT user_id, u.username, created_at AS registered_at,
       s.avg_rating AS seller_rating, b.avg_rating AS buyer_rating,
       coalesce(watched, 0) AS n_wishlist, coalesce(bought, 0) AS n_bought,
       coalesce(sold, 0) AS n_sold, coalesce(unfinished, 0) AS n_unfinished,
       coalesce(offered, 0) AS n_available
FROM users u
LEFT JOIN {{seller_ratings}} s USING (user_id)
LEFT JOIN {{bidder_ratings}} b USING (user_id)
LEFT JOIN trading USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS watched FROM {{user_wishlists}} GROUP BY ALL) USING (user_id)
LEFT JOIN (SELECT seller_id AS user_id, count(*) AS offered FROM {{available_items}} GROUP BY ALL)
    USING (user_id)
