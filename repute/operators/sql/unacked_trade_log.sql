-- Trade-log pairs whose confirmation has no direct reply containing 'added'.
WITH m AS (
  SELECT * FROM messages
  WHERE thread_id IN (SELECT thread_id FROM threads)
    AND user_key IN (SELECT user_key FROM users)
),
posts AS (SELECT * FROM m WHERE parent_id IS NULL OR parent_id = ''),
confs AS (
  SELECT * FROM m
  WHERE NOT (parent_id IS NULL OR parent_id = '') AND contains(lower(body), 'confirmed')
),
acked AS (SELECT DISTINCT parent_id FROM messages WHERE contains(lower(body), 'added') AND parent_id IS NOT NULL)
SELECT p.message_id AS post_id, c.message_id AS confirmation_id, p.user_key AS poster,
       c.user_key AS confirmer, p.body AS post_body, c.body AS confirmation_body,
       p.created AS post_created
FROM confs c JOIN posts p ON c.parent_id = p.message_id
WHERE NOT EXISTS (SELECT 1 FROM acked a WHERE a.parent_id = c.message_id)
