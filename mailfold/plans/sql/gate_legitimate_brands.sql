-- Brand mail: no outreach wording, a brand term, and a role sender.
WITH t AS (SELECT email_id, lower(coalesce(sender_email, '')) AS s, lower(coalesce(subject, '')) AS j FROM emails)
SELECT email_id,
  NOT (regexp_matches(s, 'gmail\.com|yahoo\.com|outlook\.com|hotmail\.com|let''s chat|collaboration|partnership|quick question|looking forward|can i interest you|help you grow|business plan|proposal|working with you|pick your brain|what''s new|following up|project brief|need help')
       OR regexp_matches(j, 'gmail\.com|yahoo\.com|outlook\.com|hotmail\.com|let''s chat|collaboration|partnership|quick question|looking forward|can i interest you|help you grow|business plan|proposal|working with you|pick your brain|what''s new|following up|project brief|need help'))
  AND (regexp_matches(s, 'welcome|thank you for signing up|confirm your subscription|unsubscribe|% off|sale|new arrivals|exclusive offer|free shipping|limited time|shop now|your order|newsletter|updates from|get 15%|bogo|preorder|first order|summer|collection|new products')
       OR regexp_matches(j, 'welcome|thank you for signing up|confirm your subscription|unsubscribe|% off|sale|new arrivals|exclusive offer|free shipping|limited time|shop now|your order|newsletter|updates from|get 15%|bogo|preorder|first order|summer|collection|new products'))
  AND regexp_matches(s, 'no-reply@|noreply@|newsletter@|info@|hello@|team@|support@|contact@|welcome@|shop@') AS is_brand
FROM t
