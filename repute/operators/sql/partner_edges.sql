-- Both directions of every valid trade, distinct.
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
)
SELECT poster AS user_key, confirmer AS partner FROM v
UNION
SELECT confirmer, poster FROM v
