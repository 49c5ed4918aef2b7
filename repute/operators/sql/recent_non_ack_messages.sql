-- Active-thread messages of the last 48 h without the whole word 'added'.
SELECT m.message_id, t.url || m.message_id || '/' AS link, m.created
FROM messages m JOIN threads t ON t.thread_id = m.thread_id
WHERE t.active
  AND m.created > TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 48 HOUR
  AND NOT coalesce(regexp_matches(m.body, '(^|[^A-Za-z0-9_])(?i:added)($|[^A-Za-z0-9_])'), false)
ORDER BY m.created, m.message_id
LIMIT 10000
