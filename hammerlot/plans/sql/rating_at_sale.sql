WITH with_seller AS (
    SELECT o.order_id, seller_id, buyer_id, price, o.created_at,
           count(rating) AS seller_n_ratings, avg(rating) AS seller_avg_rating
    FROM {{settle_auctions}} o
    LEFT JOIN feedback f
        ON target_id = seller_id AND target_role = 'seller' AND f.created_at < o.created_at
    GROUP BY ALL
)
SELECT o.* EXCLUDE (created_at), count(rating) AS buyer_n_ratings, avg(rating) AS buyer_avg_rating
FROM with_seller o
LEFT JOIN feedback f
    ON target_id = buyer_id AND target_role = 'buyer' AND f.created_at < o.created_at
GROUP BY ALL
