-- The ingest gate with no own terms.
WITH t AS (SELECT email_id, coalesce(subject, '') AS raw_subject, lower(coalesce(sender_email, '')) AS s,
                  lower(coalesce(subject, '')) AS j, lower(coalesce(text_content, '')) AS b FROM emails)
SELECT email_id,
  NOT (regexp_matches(raw_subject, '[A-Z0-9]{7,8}$')
       OR regexp_matches(s, 'gmail\.com|yahoo\.com|outlook\.com|hotmail\.com|let''s chat|collaboration|partnership|quick question')
       OR regexp_matches(j, 'gmail\.com|yahoo\.com|outlook\.com|hotmail\.com|let''s chat|collaboration|partnership|quick question'))
  AND (regexp_matches(s || chr(1) || j || chr(1) || b,
       'welcome|newsletter|unsubscribe|sale|% off|discount|offer|deal|shop|new arrival|exclusive|limited time|free shipping|coupon|promo|clearance|collection|no-reply@|noreply@|newsletter@|info@|hello@|team@|support@|contact@|marketing@|privacy policy|manage preferences')) AS is_marketing
FROM t
