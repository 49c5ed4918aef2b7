-- Credits that break a rule by the messages as stored now, with the first rule broken.
SELECT * FROM (
  SELECT c.confirmation_id, c.parent_id, c.poster_key, c.confirmer_key,
         CASE WHEN m.message_id IS NULL OR p.message_id IS NULL THEN 'missing'
              WHEN lower(c.poster_key) = lower(c.confirmer_key) THEN 'self'
              WHEN m.body IS NULL OR NOT (contains(lower(m.body), 'confirm') OR contains(lower(m.body), 'received'))
                THEN 'withdrawn'
              WHEN p.body IS NULL OR NOT contains(lower(p.body), lower(c.confirmer_key)) THEN 'not_tagged' END AS reason
  FROM credits c LEFT JOIN messages m ON m.message_id = c.confirmation_id
  LEFT JOIN messages p ON p.message_id = c.parent_id
) WHERE reason IS NOT NULL
