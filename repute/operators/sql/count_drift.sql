-- Recomputed, stored and displayed counts per user, with the drift.
WITH p AS (
  SELECT page_id, community, fetched_at,
         map_entries(json_transform(body, '"MAP(VARCHAR, VARCHAR)"')) AS es
  FROM flair_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
e AS (
  SELECT page_id, community, fetched_at, unnest(es) AS kv,
         unnest(generate_series(1, len(es))) AS pos
  FROM p
),
r AS (
  SELECT community, lower(kv.key) AS user_key, kv.key AS username, kv.value AS flair_text,
         fetched_at,
         row_number() OVER (PARTITION BY community, lower(kv.key)
                            ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
  FROM e
),
shown AS (
  SELECT community, user_key, username, flair_text, fetched_at
  FROM r WHERE rn = 1 AND flair_text IS NOT NULL AND flair_text <> ''
),
d AS (
  SELECT user_key,
         coalesce(try_cast(regexp_extract(flair_text, 'Trades:\s*([0-9.]+)', 1) AS DECIMAL(18, 6)),
                  0)::DECIMAL(18, 6) AS trades
  FROM shown WHERE community IN (SELECT community FROM threads WHERE active)
),
s AS (
  SELECT user_key, CASE WHEN trade_count IS NULL OR trade_count < 0 THEN 0 ELSE trade_count END AS stored
  FROM flair
),
rc AS (
  SELECT user_key, coalesce(max(stored), 0)::INTEGER AS stored, max(value)::DECIMAL(18, 6) AS highest
  FROM (SELECT user_key, stored, stored::DECIMAL(18, 6) AS value FROM s
        UNION ALL SELECT user_key, NULL, trades FROM d)
  GROUP BY user_key
)
,
m AS (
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
eff AS (
  SELECT s.user_key, (count(*) + coalesce(any_value(u.count_offset), 0))::BIGINT AS effective_count
  FROM sides s JOIN users u ON u.user_key = s.user_key
  WHERE s.user_key <> '[deleted]' GROUP BY s.user_key
),
keys AS (SELECT user_key FROM eff UNION SELECT user_key FROM flair UNION SELECT user_key FROM rc)
SELECT k.user_key, eff.effective_count, f.trade_count AS stored_count, rc.highest,
       (coalesce(f.trade_count, 0) - coalesce(eff.effective_count, 0))::BIGINT AS drift
FROM keys k
LEFT JOIN eff ON eff.user_key = k.user_key
LEFT JOIN flair f ON f.user_key = k.user_key
LEFT JOIN rc ON rc.user_key = k.user_key
