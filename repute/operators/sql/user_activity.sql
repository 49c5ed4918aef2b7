-- Known users' messages containing 'confirmed', and their posts (UNION ALL).
WITH m AS (
  SELECT m.*, u.username, t.url FROM messages m
  JOIN users u ON u.user_key = m.user_key
  LEFT JOIN threads t ON t.thread_id = m.thread_id
)
SELECT message_id, 'confirmation' AS branch, username, body, url || message_id || '/' AS link
FROM m WHERE contains(lower(body), 'confirmed')
UNION ALL
SELECT message_id, 'post', username, body, url || message_id || '/'
FROM m WHERE parent_id IS NULL OR parent_id = ''
