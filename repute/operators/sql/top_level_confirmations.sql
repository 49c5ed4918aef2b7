-- Top-level comments containing 'confirmed', with a link when the thread is registered.
SELECT m.message_id, m.user_key, m.thread_id, m.body, m.created,
       t.url || m.message_id || '/' AS link
FROM messages m LEFT JOIN threads t ON t.thread_id = m.thread_id
WHERE (m.parent_id IS NULL OR m.parent_id = '') AND contains(lower(m.body), 'confirmed')
