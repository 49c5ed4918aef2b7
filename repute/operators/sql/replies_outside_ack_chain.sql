-- Active-thread replies of the 48 h before 2024-04-01 outside every ack chain.
WITH s AS (SELECT * FROM messages WHERE thread_id IN (SELECT thread_id FROM threads WHERE active)),
acks AS (SELECT message_id, parent_id FROM s WHERE contains(lower(body), 'added')),
chain AS (
  SELECT message_id AS id FROM acks
  UNION SELECT parent_id FROM acks
  UNION SELECT p.parent_id FROM acks a JOIN messages p ON p.message_id = a.parent_id
),
cand AS (
  SELECT c.* FROM s c
  WHERE NOT (c.parent_id IS NULL OR c.parent_id = '')
    AND c.created > TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 48 HOUR
    AND c.message_id NOT IN (SELECT id FROM chain WHERE id IS NOT NULL)
)
SELECT c.message_id, t.url || c.parent_id || '/' AS parent_link, c.created
FROM cand c LEFT JOIN threads t ON t.thread_id = c.thread_id
ORDER BY c.created, c.message_id
LIMIT 10000
