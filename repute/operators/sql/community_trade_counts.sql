-- Valid trades per community of the post's thread and user, '[deleted]' dropped.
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
v AS (
  SELECT t.community, p.user_key AS poster, c.user_key AS confirmer
  FROM confs c JOIN posts p ON c.parent_id = p.message_id
  JOIN threads t ON t.thread_id = p.thread_id
  WHERE p.user_key <> c.user_key
    AND lower(p.body) LIKE '%u/' || replace(lower(c.user_key), '\', '\\') || '%' ESCAPE '\'
),
sides AS (
  SELECT community, poster AS user_key FROM v
  UNION ALL SELECT community, confirmer FROM v
)
SELECT s.community, s.user_key, u.username, count(*)::BIGINT AS trade_count
FROM sides s JOIN users u ON u.user_key = s.user_key
WHERE s.user_key <> '[deleted]'
GROUP BY s.community, s.user_key, u.username
