-- Thread 2 authors labelled with their stored count in the community of thread 4.
SELECT DISTINCT (SELECT community FROM threads WHERE thread_id = 4) AS community,
       m.user_key,
       'Trades: ' || coalesce(f.trade_count, 0)::VARCHAR || ':upvote:' AS flair_text
FROM messages m
JOIN users u ON u.user_key = m.user_key
LEFT JOIN flair f ON f.user_key = m.user_key
WHERE m.thread_id = 2
