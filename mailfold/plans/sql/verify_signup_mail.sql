-- Signups reported as successful against the mail that the address got from the store within 30 days.
WITH claims AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(domain, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '^https?://', ''), '^www\.', ''), '/$', '') AS domain,
    lower(regexp_replace(email_used, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS address,
    min(signup_timestamp) AS claimed_at
  FROM attempts WHERE success GROUP BY 1, 2
), mail AS (
  SELECT email_id, date_received, lower(regexp_replace(mailbox_email, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS address,
    lower(regexp_replace(sender_domain, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS sender
  FROM emails
), counted AS (
  SELECT c.domain, c.address, c.claimed_at, count(DISTINCT m.email_id) AS messages, min(m.date_received) AS first_mail_at
  FROM claims c LEFT JOIN mail m ON m.address = c.address AND (m.sender = c.domain OR ends_with(m.sender, '.' || c.domain))
    AND m.date_received >= c.claimed_at AND m.date_received < c.claimed_at + INTERVAL 30 DAYS
  WHERE c.domain <> '' AND c.address <> ''
  GROUP BY ALL
)
SELECT *, CASE WHEN messages > 0 THEN 'confirmed' WHEN claimed_at + INTERVAL 30 DAYS > TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'waiting'
  ELSE 'silent' END AS verdict
FROM counted
