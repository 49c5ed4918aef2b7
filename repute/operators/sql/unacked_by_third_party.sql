-- Thread 2 confirmations not acked by a third party under the confirmation or its post.
WITH m AS (
  SELECT * FROM messages
  WHERE thread_id IN (2) AND user_key IN (SELECT user_key FROM users)
),
confs AS (
  SELECT * FROM m
  WHERE NOT (parent_id IS NULL OR parent_id = '') AND contains(lower(body), 'confirmed')
),
posts AS (SELECT * FROM m WHERE parent_id IS NULL OR parent_id = ''),
acks AS (SELECT parent_id, user_key FROM m WHERE contains(lower(body), 'added')),
acked AS (
  SELECT c.message_id
  FROM confs c JOIN posts p ON c.parent_id = p.message_id
  WHERE EXISTS (
    SELECT 1 FROM acks a
    WHERE (a.parent_id = c.message_id OR a.parent_id = p.message_id)
      AND a.user_key <> p.user_key AND a.user_key <> c.user_key)
)
SELECT c.parent_id, c.message_id AS confirmation_id, t.url || c.parent_id || '/' AS link,
       c.created
FROM confs c LEFT JOIN threads t ON t.thread_id = c.thread_id
WHERE c.message_id NOT IN (SELECT message_id FROM acked)
