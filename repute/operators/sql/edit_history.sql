-- Every version of the texts that changed between fetches, walking the dumps' comments from the top down.
WITH RECURSIVE dumps AS (
  SELECT fetched_at, payload::JSON AS doc FROM thread_dumps WHERE json_valid(payload)
),
nodes AS (
  SELECT fetched_at, unnest(json_extract(doc, '$.comments[*]')) AS node FROM dumps
  WHERE json_extract_string(doc, '$.thread_id') IN (SELECT thread_key FROM threads)
  UNION ALL
  SELECT fetched_at, unnest(json_extract(node, '$.replies[*]')) FROM nodes
),
fetches AS (
  SELECT json_extract_string(node, '$.id') AS message_id, fetched_at, json_extract_string(node, '$.body') AS body FROM nodes
  UNION
  SELECT reply_id, fetched_at, body FROM fetched_replies
),
steps AS (
  SELECT *, (lag(body) OVER w IS DISTINCT FROM body)::INT AS new
  FROM fetches WHERE body IS NOT NULL AND message_id IS NOT NULL
  WINDOW w AS (PARTITION BY message_id ORDER BY fetched_at, body)
),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY message_id ORDER BY fetched_at, body)::BIGINT AS version FROM steps
),
versions AS (
  SELECT message_id, version, any_value(body) AS body, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
  FROM numbered GROUP BY ALL
),
confirmed AS (
  SELECT parent_id, min(created) AS at FROM messages WHERE contains(lower(body), 'confirmed') GROUP BY ALL
)
SELECT v.message_id, v.version, v.body, v.first_seen, v.last_seen,
       coalesce(p.last_seen >= c.at, false) AS after_confirmation
FROM versions v LEFT JOIN versions p ON p.message_id = v.message_id AND p.version = v.version - 1
LEFT JOIN confirmed c ON c.parent_id = v.message_id
WHERE v.message_id IN (SELECT message_id FROM versions WHERE version = 2)
