-- Every (ancestor, descendant, distance) of the stored forest.
WITH RECURSIVE d(ancestor_id, message_id, distance) AS (
  SELECT p.message_id, c.message_id, 1
  FROM messages c JOIN messages p ON c.parent_id = p.message_id
  UNION ALL
  SELECT d.ancestor_id, c.message_id, d.distance + 1
  FROM d JOIN messages c ON c.parent_id = d.message_id
)
SELECT ancestor_id, message_id, distance::INTEGER AS distance FROM d
