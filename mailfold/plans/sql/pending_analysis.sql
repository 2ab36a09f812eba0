-- Recent emails (latest row per id) that no annotation row mentions: the annotator's queue.
WITH latest AS (
  SELECT email_id, sender_domain, subject, processed_at FROM emails WHERE email_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY processed_at DESC NULLS LAST) = 1
)
SELECT * FROM latest
WHERE processed_at >= TIMESTAMP '2024-06-24 00:00:00'
  AND email_id NOT IN (SELECT email_id FROM analyses WHERE email_id IS NOT NULL)
