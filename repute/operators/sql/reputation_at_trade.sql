-- Each trader's label in the post's community when a trade was posted: the latest page before it that names them.
WITH m AS (
  SELECT * FROM messages WHERE thread_id IN (SELECT thread_id FROM threads) AND user_key IN (SELECT user_key FROM users)
),
t AS (
  SELECT c.message_id AS confirmation_id, p.message_id AS post_id, h.community, p.created AS posted,
         p.user_key AS poster, c.user_key AS confirmer
  FROM m c JOIN m p ON c.parent_id = p.message_id AND (p.parent_id IS NULL OR p.parent_id = '')
  JOIN threads h ON h.thread_id = p.thread_id
  WHERE contains(lower(c.body), 'confirmed') AND p.user_key <> c.user_key
    AND lower(p.body) LIKE '%u/' || replace(lower(c.user_key), '\', '\\') || '%' ESCAPE '\'
),
pages AS (
  SELECT page_id, community, fetched_at,
         unnest(map_entries(json_transform(body, '"MAP(VARCHAR, VARCHAR)"'))) AS kv
  FROM flair_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
shown AS (
  SELECT community, lower(kv.key) AS user_key, fetched_at, page_id, nullif(kv.value, '') AS label FROM pages
  QUALIFY row_number() OVER (PARTITION BY page_id, lower(kv.key) ORDER BY kv.key) = 1
),
side AS (
  SELECT t.confirmation_id, t.confirmer = s.user_key AS confirms, s.label FROM t
  JOIN shown s ON s.community = t.community AND s.user_key IN (t.poster, t.confirmer) AND s.fetched_at <= t.posted
  QUALIFY row_number() OVER (PARTITION BY t.confirmation_id, s.user_key ORDER BY s.fetched_at DESC, s.page_id DESC) = 1
),
read AS (
  SELECT *, CASE WHEN label IS NOT NULL THEN coalesce(try_cast(
    regexp_extract(label, 'Trades:\s*([0-9.]+)', 1) AS DECIMAL(18, 6)), 0)::DECIMAL(18, 6) END AS trades FROM side
)
SELECT t.*, p.label AS poster_label, p.trades AS poster_trades, c.label AS confirmer_label, c.trades AS confirmer_trades
FROM t LEFT JOIN read p ON p.confirmation_id = t.confirmation_id AND NOT p.confirms
LEFT JOIN read c ON c.confirmation_id = t.confirmation_id AND c.confirms
