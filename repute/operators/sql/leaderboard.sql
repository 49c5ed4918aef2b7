-- Users ranked by stored count, then user_key.
SELECT row_number() OVER (ORDER BY coalesce(f.trade_count, 0) DESC, u.user_key)::BIGINT AS rank,
       u.user_key, u.username, coalesce(f.trade_count, 0)::INTEGER AS trade_count
FROM users u JOIN flair f ON f.user_key = u.user_key
