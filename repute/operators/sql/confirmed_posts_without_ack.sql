-- Posts without an acked grandchild that have a direct reply containing 'confirmed'.
WITH s AS (SELECT * FROM messages WHERE thread_id IN (SELECT thread_id FROM threads)),
g AS (
  SELECT parent_id FROM messages
  WHERE regexp_matches(body, '(^|[^A-Za-z0-9_])(?i:added)($|[^A-Za-z0-9_])')
),
acked AS (
  SELECT mid.parent_id FROM s mid
  WHERE mid.message_id IN (SELECT parent_id FROM g WHERE parent_id IS NOT NULL)
)
SELECT p.message_id, t.url || p.message_id || '/' AS link, p.created
FROM s p LEFT JOIN threads t ON t.thread_id = p.thread_id
WHERE (p.parent_id IS NULL OR p.parent_id = '')
  AND NOT EXISTS (SELECT 1 FROM acked a WHERE a.parent_id = p.message_id)
  AND EXISTS (SELECT 1 FROM s r WHERE r.parent_id = p.message_id
              AND contains(lower(r.body), 'confirmed'))
