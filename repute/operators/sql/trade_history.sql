-- Valid trades with the post's time, both bodies and a link to the post.
WITH m AS (
  SELECT * FROM messages
  WHERE thread_id IN (SELECT thread_id FROM threads)
    AND user_key IN (SELECT user_key FROM users)
),
posts AS (SELECT * FROM m WHERE parent_id IS NULL OR parent_id = ''),
confs AS (
  SELECT * FROM m
  WHERE NOT (parent_id IS NULL OR parent_id = '') AND contains(lower(body), 'confirmed')
)
SELECT p.message_id AS post_id, c.message_id AS confirmation_id, p.created,
       p.user_key AS poster, c.user_key AS confirmer, p.body AS trade,
       c.body AS confirmation, t.url || p.message_id || '/' AS link
FROM confs c JOIN posts p ON c.parent_id = p.message_id
LEFT JOIN threads t ON t.thread_id = p.thread_id
WHERE p.user_key <> c.user_key
  AND lower(p.body) LIKE '%u/' || replace(lower(c.user_key), '\', '\\') || '%' ESCAPE '\'
