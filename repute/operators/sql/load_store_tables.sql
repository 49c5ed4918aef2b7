-- Messages with their known author attached; '' parents become NULL.
SELECT m.message_id, nullif(m.parent_id, '') AS parent_id, m.user_key, u.username,
       m.thread_id, m.body, m.created, m.raw_json
FROM messages m JOIN users u ON u.user_key = m.user_key
