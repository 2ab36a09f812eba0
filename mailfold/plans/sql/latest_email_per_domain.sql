-- Newest recent marketing message per sender domain (NULL domains together).
SELECT sender_domain, email_id, subject, processed_at FROM emails
WHERE processed_at >= TIMESTAMP '2024-06-01 00:00:00' AND length(html_content) > 100 AND subject IS NOT NULL
  AND lower(subject) NOT LIKE '%unsubscribe%' AND lower(subject) NOT LIKE '%confirm%subscription%'
  AND lower(subject) NOT LIKE '%verify%email%'
QUALIFY row_number() OVER (PARTITION BY sender_domain ORDER BY processed_at DESC, email_id DESC) = 1
