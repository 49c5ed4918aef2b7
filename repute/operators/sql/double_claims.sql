-- Pairs of traders with several posts, each within seven days of the one before.
WITH m AS (
  SELECT * FROM messages WHERE thread_id IN (SELECT thread_id FROM threads) AND user_key IN (SELECT user_key FROM users)
),
t AS (
  SELECT least(p.user_key, c.user_key) AS user_a, greatest(p.user_key, c.user_key) AS user_b, p.message_id AS post_id,
         p.created, p.thread_id, c.message_id AS confirmation_id
  FROM m c JOIN m p ON c.parent_id = p.message_id AND (p.parent_id IS NULL OR p.parent_id = '')
  WHERE contains(lower(c.body), 'confirmed') AND p.user_key <> c.user_key AND p.created IS NOT NULL
    AND '[deleted]' NOT IN (p.user_key, c.user_key)
    AND lower(p.body) LIKE '%u/' || replace(lower(c.user_key), '\', '\\') || '%' ESCAPE '\'
),
posts AS (SELECT DISTINCT user_a, user_b, post_id, created, community FROM t LEFT JOIN threads USING (thread_id)),
gaps AS (
  SELECT *, (coalesce(created - lag(created) OVER w > INTERVAL 7 DAYS, true))::INT AS starts FROM posts
  WINDOW w AS (PARTITION BY user_a, user_b ORDER BY created, post_id)
),
deals AS (SELECT *, sum(starts) OVER (PARTITION BY user_a, user_b ORDER BY created, post_id) AS deal FROM gaps),
paid AS (
  SELECT user_a, user_b, post_id, count(*) AS trades,
         count(*) FILTER (confirmation_id IN (SELECT confirmation_id FROM credits)) AS credited FROM t GROUP BY ALL
)
SELECT user_a, user_b, min(created) AS first_posted, max(created) AS last_posted,
       list(post_id ORDER BY created, post_id) AS post_ids, count(DISTINCT community) AS communities,
       sum(trades)::BIGINT AS trades, sum(credited)::BIGINT AS credited
FROM deals JOIN paid USING (user_a, user_b, post_id) GROUP BY user_a, user_b, deal HAVING count(*) > 1
