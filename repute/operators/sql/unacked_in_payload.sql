-- Confirmations of the 72 h before 2024-04-01 whose payload lacks a cased 'Added'.
SELECT m.message_id, m.parent_id, m.created,
       CASE WHEN m.parent_id IS NULL OR m.parent_id = '' THEN NULL
            ELSE t.url || m.parent_id || '/' END AS parent_link,
       m.raw_json
FROM messages m LEFT JOIN threads t ON t.thread_id = m.thread_id
WHERE contains(lower(m.body), 'confirmed')
  AND m.created > TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 72 HOUR
  AND (m.raw_json IS NULL OR NOT contains(m.raw_json, 'Added'))
