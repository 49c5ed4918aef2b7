-- Acked confirmations and posts with an acked confirmation, of known users.
WITH m AS (
  SELECT m.*, u.username, t.url FROM messages m
  JOIN users u ON u.user_key = m.user_key
  LEFT JOIN threads t ON t.thread_id = m.thread_id
),
ack_parents AS (SELECT parent_id FROM messages WHERE contains(lower(body), 'added') AND parent_id IS NOT NULL),
acked_confs AS (
  SELECT parent_id FROM messages
  WHERE contains(lower(body), 'confirmed') AND parent_id IS NOT NULL
    AND message_id IN (SELECT parent_id FROM ack_parents)
)
SELECT message_id, 'confirmation' AS branch, username, body, url || message_id || '/' AS link
FROM m WHERE contains(lower(body), 'confirmed') AND message_id IN (SELECT parent_id FROM ack_parents)
UNION ALL
SELECT message_id, 'post', username, body, url || message_id || '/'
FROM m WHERE (parent_id IS NULL OR parent_id = '') AND message_id IN (SELECT parent_id FROM acked_confs)
