SELECT user_id, created_at AS registered_at FROM users
