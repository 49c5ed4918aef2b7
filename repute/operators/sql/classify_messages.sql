-- Post, confirmation, credit-candidate and ack flags of every message.
SELECT message_id,
       (parent_id IS NULL OR parent_id = '') AS is_post,
       NOT (parent_id IS NULL OR parent_id = '') AND coalesce(contains(lower(body), 'confirmed'), false) AS is_confirmation,
       NOT (parent_id IS NULL OR parent_id = '')
         AND coalesce(contains(lower(body), 'confirm') OR contains(lower(body), 'received'), false) AS is_candidate,
       coalesce(contains(lower(body), 'added'), false) AS is_ack
FROM messages
