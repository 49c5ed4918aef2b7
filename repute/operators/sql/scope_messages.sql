-- Messages of registered threads.
SELECT * FROM messages WHERE thread_id IN (SELECT thread_id FROM threads)
