-- Fetched replies cleaned into message form.
SELECT reply_id AS message_id,
       regexp_replace(parent_ref, '^t[13]_', '') AS parent_id,
       coalesce(author, '[deleted]') AS author,
       lower(coalesce(author, '[deleted]')) AS user_key,
       coalesce(body, '') AS body,
       coalesce(make_timestamp(floor(created_utc::DECIMAL(38, 9) * 1000000)::BIGINT),
                TIMESTAMP '1970-01-01 00:00:00') AS created,
       thread_id, fetched_at
FROM fetched_replies
