-- Highest of the stored count and the counts displayed in active communities.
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
SELECT user_key, stored, highest FROM rc
