-- Confirmations credited but never acknowledged, acknowledged but never credited, or sharing their post.
WITH acked AS (
  SELECT message_id, parent_id FROM messages
  WHERE parent_id <> '' AND (contains(lower(body), 'confirm') OR contains(lower(body), 'received'))
    AND message_id IN (SELECT parent_id FROM messages WHERE contains(lower(body), 'added'))
),
b AS (
  SELECT coalesce(c.confirmation_id, a.message_id) AS confirmation_id,
         coalesce(c.parent_id, a.parent_id) AS parent_id,
         c.confirmation_id IS NOT NULL AS in_ledger, a.message_id IS NOT NULL AS acked
  FROM credits c FULL JOIN acked a ON a.message_id = c.confirmation_id
)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY parent_id) AS same_parent FROM b)
WHERE in_ledger <> acked OR same_parent > 1
