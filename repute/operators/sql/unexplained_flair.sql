-- Displayed counts that rose by more than the trades claimed since the best earlier one, counted one by one.
WITH pages AS (
  SELECT page_id, community, fetched_at,
         unnest(map_entries(json_transform(body, '"MAP(VARCHAR, VARCHAR)"'))) AS kv
  FROM flair_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
seen AS (
  SELECT lower(kv.key) AS user_key, page_id, community, fetched_at,
         max(coalesce(try_cast(regexp_extract(kv.value, 'Trades:\s*([0-9.]+)', 1) AS DECIMAL(18, 6)), 0)::DECIMAL(18, 6))
           AS seen_count
  FROM pages WHERE kv.value <> '' GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY fetched_at, page_id) AS n FROM seen),
best AS (
  SELECT s.user_key, s.page_id, max({'c': e.seen_count, 'at': e.fetched_at}) AS b
  FROM ranked s JOIN ranked e ON e.user_key = s.user_key AND e.n < s.n GROUP BY ALL
),
claims AS (
  SELECT m.created, m.user_key AS a, p.user_key AS b FROM messages m JOIN messages p ON p.message_id = m.parent_id
  WHERE (contains(lower(m.body), 'confirm') OR contains(lower(m.body), 'received')) AND m.user_key <> p.user_key
)
SELECT * FROM (
  SELECT s.user_key, s.page_id, s.community, s.fetched_at, s.seen_count, b.b.c AS best_before, b.b.at AS since,
         (SELECT count(*) FROM claims c WHERE (c.a = s.user_key OR c.b = s.user_key)
            AND c.created > b.b.at AND c.created <= s.fetched_at) AS earned
  FROM seen s JOIN best b USING (user_key, page_id)
) WHERE seen_count - best_before > earned
