-- Rows and activity totals of the engagement state.
SELECT count(*) AS domains,
  CAST(coalesce(sum(CASE WHEN engagement_type = 'engagement' THEN activity_count END), 0) AS BIGINT) AS engagement_total,
  CAST(coalesce(sum(CASE WHEN engagement_type = 'confirmation' THEN activity_count END), 0) AS BIGINT) AS confirmation_total,
  CAST(coalesce(sum(CASE WHEN engagement_type = 'confirmation' AND email_ids IS NOT NULL THEN len(email_ids) END), 0) AS BIGINT) AS confirmed_emails
FROM activity_state
