WITH linked AS (
    SELECT l.*, state,
           translate(trim(title, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS goods,
           lag(item_id) OVER same AS previous_item_id,
           starting_price - lag(starting_price) OVER same AS price_change,
           coalesce(lag(state) OVER same = 'unsold'
                    AND lag(l.closed_at) OVER same <= l.listed_at, false) AS is_relisting
    FROM listings l JOIN {{close_auctions}} USING (item_id)
    WINDOW same AS (PARTITION BY l.seller_id, goods ORDER BY l.listed_at, item_id)
), chained AS (
    SELECT *, count(*) FILTER (WHERE NOT is_relisting) OVER (
        PARTITION BY seller_id, goods ORDER BY listed_at, item_id) AS chain_number
    FROM linked
)
SELECT item_id, seller_id, previous_item_id, first_value(item_id) OVER run AS first_item_id,
       (row_number() OVER run)::INT AS attempt, price_change::DECIMAL(18, 2) AS price_change, state
FROM chained
WINDOW run AS (PARTITION BY seller_id, goods, chain_number ORDER BY listed_at, item_id)
QUALIFY is_relisting
