SELECT user_id, created_at AS registered_at,
       if(created_at < :as_of - INTERVAL 30 DAY, 1, 2) AS run_number
FROM users
