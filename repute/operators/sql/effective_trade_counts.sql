-- Recomputed trade count plus the user's offset (NULL offset as 0).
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
  SELECT p.user_key AS poster, c.user_key AS confirmer
  FROM confs c JOIN posts p ON c.parent_id = p.message_id
  WHERE p.user_key <> c.user_key
    AND lower(p.body) LIKE '%u/' || replace(lower(c.user_key), '\', '\\') || '%' ESCAPE '\'
),
sides AS (SELECT poster AS user_key FROM v UNION ALL SELECT confirmer FROM v),
counts AS (
  SELECT user_key, count(*)::BIGINT AS trade_count FROM sides
  WHERE user_key <> '[deleted]' GROUP BY user_key
)
SELECT c.user_key, u.username, c.trade_count,
       (c.trade_count + coalesce(u.count_offset, 0))::BIGINT AS effective_count
FROM counts c JOIN users u ON u.user_key = c.user_key
