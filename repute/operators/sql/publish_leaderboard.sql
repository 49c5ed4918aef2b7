-- Username and stored count of users with a flair row.
SELECT u.username, coalesce(f.trade_count, 0)::INTEGER AS trade_count
FROM users u JOIN flair f ON f.user_key = u.user_key
