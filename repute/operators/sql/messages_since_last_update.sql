-- Active-thread messages newer than the latest flair update.
SELECT m.* FROM messages m
WHERE m.thread_id IN (SELECT thread_id FROM threads WHERE active)
  AND m.created IS NOT NULL
  AND ((SELECT max(updated) FROM flair) IS NULL OR m.created > (SELECT max(updated) FROM flair))
