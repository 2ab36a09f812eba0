-- Subject promotion flags, body lengths and markup quality per message.
SELECT email_id,
  regexp_matches(lower(coalesce(subject, '')), 'discount|sale|off|%') AS has_discount,
  regexp_matches(lower(coalesce(subject, '')), 'limited|hurry|today|now') AS has_urgency,
  CAST(length(coalesce(text_content, '')) AS BIGINT) AS text_length,
  CAST(length(coalesce(html_content, '')) AS BIGINT) AS html_length,
  CASE WHEN length(coalesce(html_content, '')) > 1000 THEN 'high' ELSE 'medium' END AS quality
FROM emails
