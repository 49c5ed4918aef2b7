-- Unknown names tagged in open trade posts and the users one edit away, by comparing every pair.
WITH posts AS (
  SELECT m.message_id, m.user_key, t.url || m.message_id || '/' AS link,
         regexp_extract_all(m.body, '(?:^|[\s\x0b\x{1c}-\x{1f}\x{85}\pZ])[uU]/([A-Za-z0-9_-]+)', 1) AS tags
  FROM messages m JOIN threads t USING (thread_id)
  WHERE (m.parent_id IS NULL OR m.parent_id = '') AND m.user_key IN (SELECT user_key FROM users)
    AND m.message_id NOT IN (SELECT parent_id FROM messages WHERE parent_id <> '' AND contains(lower(body), 'confirmed'))
),
tags AS (SELECT DISTINCT message_id, user_key, link, lower(unnest(tags)) AS tagged FROM posts)
SELECT t.message_id, t.tagged, u.user_key AS suggestion, t.link
FROM tags t JOIN users u ON levenshtein(t.tagged, u.user_key) = 1
WHERE t.tagged NOT IN (SELECT user_key FROM users) AND u.user_key <> t.user_key
