-- Sends per sender domain and title: copies that follow each other within 24 hours.
WITH m AS (
  SELECT sender_domain, lower(regexp_replace(coalesce(subject, ''), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS title,
    date_received, email_id, mailbox_email
  FROM emails WHERE sender_domain IS NOT NULL AND date_received IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN date_received - lag(date_received) OVER w <= INTERVAL 24 HOURS THEN 0 ELSE 1 END AS starts
  FROM m WINDOW w AS (PARTITION BY sender_domain, title ORDER BY date_received)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY sender_domain, title ORDER BY date_received ROWS UNBOUNDED PRECEDING) AS send FROM marked
)
SELECT sender_domain, title, min(date_received) AS started, max(date_received) AS ended,
  count(DISTINCT email_id) AS messages, count(DISTINCT mailbox_email) AS mailboxes
FROM numbered GROUP BY sender_domain, title, send
