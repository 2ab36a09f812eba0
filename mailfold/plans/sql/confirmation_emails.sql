-- Recent messages asking to confirm a subscription or verify an address.
SELECT email_id, sender_domain, subject, processed_at FROM emails
WHERE processed_at >= TIMESTAMP '2024-06-01 00:00:00'
  AND (lower(subject) LIKE '%confirm%subscription%' OR lower(subject) LIKE '%verify%email%'
    OR lower(subject) LIKE '%activate%account%' OR lower(subject) LIKE '%complete%signup%'
    OR lower(subject) LIKE '%welcome%confirm%'
    OR lower(text_content) LIKE '%confirm%subscription%' OR lower(text_content) LIKE '%click%confirm%'
    OR lower(html_content) LIKE '%confirm%subscription%')
