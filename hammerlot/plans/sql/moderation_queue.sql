WITH partners AS (
    SELECT DISTINCT unnest([buyer_id, seller_id]) AS trader_id,
           unnest([seller_id, buyer_id]) AS partner_id
    FROM {{settle_auctions}}
), reported AS (
    SELECT reported_user_id AS user_id, count(*) AS n_reports,
           count(DISTINCT reporter_id) AS n_reporters,
           count(DISTINCT partner_id) AS n_partner_reporters, max(requested_at) AS last_reported_at
    FROM {{create_reports}}
    LEFT JOIN partners ON trader_id = reported_user_id AND partner_id = reporter_id
    WHERE status = 'accepted' AND requested_at <= :as_of AND reported_user_id <> reporter_id
    GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (ORDER BY n_partner_reporters DESC, n_reporters DESC, user_id) AS position,
       n_reports, n_reporters, n_partner_reporters, last_reported_at,
       (SELECT avg(rating) FROM feedback WHERE target_id = user_id AND created_at <= :as_of)
           AS avg_rating,
       coalesce(offered, 0) AS n_available
FROM reported
LEFT JOIN (SELECT seller_id, count(*) AS offered FROM {{available_items}} GROUP BY ALL)
    ON seller_id = user_id
