-- Overrides with their user's spelling and their thread's community.
SELECT o.user_key, o.thread_id, u.username, t.community, t.active, o.override_text
FROM flair_overrides o
JOIN users u ON u.user_key = o.user_key
JOIN threads t ON t.thread_id = o.thread_id
