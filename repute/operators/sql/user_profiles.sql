-- Stored count, emoji names and last update of users with a flair row.
SELECT u.user_key, u.username, f.trade_count,
       CASE WHEN f.emojis IS NULL OR NOT json_valid(f.emojis) THEN []::VARCHAR[]
            WHEN json_type(f.emojis) = 'VARCHAR' THEN [f.emojis ->> '$']
            WHEN json_type(f.emojis) = 'ARRAY'
              THEN list_transform(list_filter(json_extract(f.emojis, '$[*]'),
                                              lambda x: json_type(x) = 'VARCHAR'),
                                  lambda x: x ->> '$')
            ELSE []::VARCHAR[] END AS emojis,
       f.updated
FROM users u JOIN flair f ON f.user_key = u.user_key
