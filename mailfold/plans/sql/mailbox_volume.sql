-- Per mailbox: recent volume, the subject mix of its last 20 messages, distinct senders and a projection.
WITH typed AS (
  SELECT mailbox_email, email_id, processed_at, sender_email,
    CASE WHEN contains(lower(coalesce(subject, '')), 'welcome') OR contains(lower(coalesce(subject, '')), 'thank you for signing up') THEN 'welcome'
         WHEN contains(lower(coalesce(subject, '')), 'newsletter') OR contains(lower(coalesce(sender_email, '')), 'unsubscribe') THEN 'newsletter'
         WHEN contains(lower(coalesce(subject, '')), 'confirm') OR contains(lower(coalesce(subject, '')), 'verify') THEN 'confirmation'
         WHEN regexp_matches(lower(coalesce(subject, '')), 'sale|offer|discount|deal|promo') THEN 'promotional'
         ELSE 'other' END AS t,
    row_number() OVER (PARTITION BY mailbox_email ORDER BY processed_at DESC NULLS LAST, email_id DESC NULLS LAST) AS n
  FROM emails
), per_box AS (
  SELECT mailbox_email,
    count(*) FILTER (WHERE processed_at >= TIMESTAMP '2024-06-24 00:00:00') AS recent,
    count(*) FILTER (WHERE n <= 20 AND t = 'welcome') AS welcome,
    count(*) FILTER (WHERE n <= 20 AND t = 'newsletter') AS newsletter,
    count(*) FILTER (WHERE n <= 20 AND t = 'confirmation') AS confirmation,
    count(*) FILTER (WHERE n <= 20 AND t = 'promotional') AS promotional,
    count(*) FILTER (WHERE n <= 20 AND t = 'other') AS other,
    count(DISTINCT sender_email) AS senders
  FROM typed GROUP BY mailbox_email
)
SELECT *, (SELECT avg(recent) FROM per_box) * (SELECT count(*) FROM per_box) AS projected_total FROM per_box
