-- Weekly mail per sender domain (Monday weeks, UTC) with the domain's first and last mail and the week's status.
WITH rows AS (
  SELECT sender_domain, mailbox_email, coalesce(date_received, processed_at) AS t FROM emails
  WHERE sender_domain IS NOT NULL AND coalesce(date_received, processed_at) IS NOT NULL
), weekly AS (
  SELECT sender_domain, CAST(date_trunc('week', t) AS DATE) AS week_start, count(*) AS messages,
    count(DISTINCT mailbox_email) AS mailboxes
  FROM rows GROUP BY 1, 2
), span AS (
  SELECT sender_domain, min(t) AS first_mail, max(t) AS last_mail FROM rows GROUP BY 1
)
SELECT w.sender_domain, w.week_start, w.messages, w.mailboxes, s.first_mail, s.last_mail,
  CASE WHEN w.week_start = CAST(date_trunc('week', s.first_mail) AS DATE) THEN 'new'
       WHEN w.week_start = CAST(date_trunc('week', s.last_mail) AS DATE) THEN 'latest' ELSE 'active' END AS status
FROM weekly w JOIN span s USING (sender_domain)
