-- First page (20 rows, newest post first, ties by confirmation_id) of the trade
-- history of the user named in the most valid trades (ties: smallest user_key),
-- with each row's position and the number of pages.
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
valid AS (
  SELECT p.message_id AS post_id, c.message_id AS confirmation_id, p.created,
         p.user_key AS poster, c.user_key AS confirmer, p.body AS trade,
         c.body AS confirmation, t.url || p.message_id || '/' AS link
  FROM confs c JOIN posts p ON c.parent_id = p.message_id
  LEFT JOIN threads t ON t.thread_id = p.thread_id
  WHERE p.user_key <> c.user_key
    AND lower(p.body) LIKE '%u/' || replace(lower(c.user_key), '\', '\\') || '%' ESCAPE '\'
),
sides AS (SELECT poster AS u FROM valid UNION ALL SELECT confirmer AS u FROM valid),
busiest AS (
  SELECT u FROM sides WHERE u IS NOT NULL GROUP BY u ORDER BY count(*) DESC, u ASC LIMIT 1
),
hist AS (
  SELECT * FROM valid
  WHERE poster = (SELECT u FROM busiest) OR confirmer = (SELECT u FROM busiest)
),
ranked AS (
  SELECT *,
         row_number() OVER (ORDER BY coalesce(created, TIMESTAMP '1970-01-01') DESC,
                                     confirmation_id ASC) AS position,
         count(*) OVER () AS n
  FROM hist
)
SELECT position::BIGINT AS position, confirmation_id, post_id, created, poster, confirmer,
       trade, confirmation, link, greatest(1, ceil(n / 20.0))::BIGINT AS total_pages
FROM ranked
WHERE position <= 20
