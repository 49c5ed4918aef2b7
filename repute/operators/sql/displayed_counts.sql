-- Decimal count and emoji names of each current displayed label.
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
)
SELECT community, user_key, flair_text,
       coalesce(try_cast(regexp_extract(flair_text, 'Trades:\s*([0-9.]+)', 1) AS DECIMAL(18, 6)),
                0)::DECIMAL(18, 6) AS trades,
       regexp_extract_all(flair_text, ':([\pL\pN_]+?):', 1) AS emojis
FROM shown
