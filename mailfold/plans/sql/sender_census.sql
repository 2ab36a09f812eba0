-- Per sender domain: messages, the earliest message's subject (50 characters), any marketing-looking mail.
WITH ranked AS (
  SELECT sender_domain, subject,
    row_number() OVER (PARTITION BY sender_domain ORDER BY date_received ASC NULLS LAST, email_id) AS n,
    NOT (regexp_matches(lower(coalesce(sender_email, '')), 'gmail\.com|yahoo\.com|outlook\.com|hotmail\.com|let''s chat|collaboration|partnership')
      OR regexp_matches(lower(coalesce(subject, '')), 'gmail\.com|yahoo\.com|outlook\.com|hotmail\.com|let''s chat|collaboration|partnership')) AS ok
  FROM emails WHERE sender_domain IS NOT NULL
)
SELECT sender_domain, count(*) AS messages,
  substr(max(CASE WHEN n = 1 THEN subject END), 1, 50) AS first_subject,
  bool_or(ok) AS any_marketing
FROM ranked GROUP BY sender_domain
