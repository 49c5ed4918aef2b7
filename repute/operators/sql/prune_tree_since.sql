-- Messages newer than 2024-03-25 whose stored ancestors are all newer too.
WITH RECURSIVE fresh AS (
  SELECT * FROM messages WHERE created > TIMESTAMP '2024-03-25 00:00:00'
),
keep(message_id) AS (
  SELECT f.message_id FROM fresh f
  WHERE f.parent_id IS NULL OR f.parent_id = ''
     OR f.parent_id NOT IN (SELECT message_id FROM messages)
  UNION ALL
  SELECT f.message_id FROM fresh f JOIN keep k ON f.parent_id = k.message_id
)
SELECT * FROM messages WHERE message_id IN (SELECT message_id FROM keep)
