SELECT DISTINCT * FROM bids WHERE received_at <= placed_at + INTERVAL 10 MINUTE
