-- Engagement due per sender domain (no activity in 7 days) and confirmation emails still open.
WITH domains AS (SELECT DISTINCT sender_domain FROM emails WHERE sender_domain IS NOT NULL),
eng AS (SELECT brand_domain, last_activity FROM activity_state WHERE engagement_type = 'engagement'),
conf AS (SELECT brand_domain, email_ids FROM activity_state WHERE engagement_type = 'confirmation'),
msgs AS (
  SELECT email_id, sender_domain FROM emails
  WHERE processed_at >= TIMESTAMP '2024-06-01 00:00:00'
    AND (lower(subject) LIKE '%confirm%subscription%' OR lower(subject) LIKE '%verify%email%'
      OR lower(subject) LIKE '%activate%account%' OR lower(subject) LIKE '%complete%signup%'
      OR lower(subject) LIKE '%welcome%confirm%'
      OR lower(text_content) LIKE '%confirm%subscription%' OR lower(text_content) LIKE '%click%confirm%'
      OR lower(html_content) LIKE '%confirm%subscription%')
)
SELECT 'engagement' AS kind, d.sender_domain, NULL AS email_id,
  e.brand_domain IS NULL OR e.last_activity IS NULL
    OR e.last_activity <= TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 7 DAY AS due
FROM domains d LEFT JOIN eng e ON e.brand_domain = d.sender_domain
UNION ALL
SELECT 'confirmation', m.sender_domain, m.email_id,
  NOT coalesce(list_contains(c.email_ids, m.email_id), false)
FROM msgs m LEFT JOIN conf c ON c.brand_domain = m.sender_domain
