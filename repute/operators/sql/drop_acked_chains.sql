-- The batch since the last flair update without acks, their parents and grandparents.
WITH b AS (
  SELECT m.* FROM messages m
  WHERE m.thread_id IN (SELECT thread_id FROM threads WHERE active)
    AND m.created IS NOT NULL
    AND ((SELECT max(updated) FROM flair) IS NULL OR m.created > (SELECT max(updated) FROM flair))
),
acks AS (SELECT message_id, parent_id FROM b WHERE contains(lower(body), 'added')),
gone AS (
  SELECT message_id AS id FROM acks
  UNION SELECT parent_id FROM acks
  UNION SELECT p.parent_id FROM acks a JOIN b p ON p.message_id = a.parent_id
)
SELECT * FROM b WHERE message_id NOT IN (SELECT id FROM gone WHERE id IS NOT NULL)
