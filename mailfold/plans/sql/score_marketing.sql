-- Marketing score per message: body terms, sender patterns, no-reply and unsubscribe bonuses, markup volume.
WITH m AS (
  SELECT email_id, html_content, lower(coalesce(sender_email, '')) AS sender,
    lower(coalesce(text_content, '') || ' ' || coalesce(html_content, '')) AS content
  FROM emails
), s AS (
  SELECT email_id, html_content,
    len(list_filter(['unsubscribe', 'newsletter', 'promotion', 'discount', 'offer', 'sale', 'deal', 'limited time',
      'exclusive', 'free shipping', 'thank you for signing up', 'welcome', 'get started', 'click here', 'shop now',
      'learn more', 'special offer', 'save money', 'don''t miss', 'act now', 'expires'], lambda t: contains(content, t)))
    + 2 * len(list_filter(['noreply', 'newsletter', 'marketing', 'promo', 'offers', 'notifications', 'hello@', 'hi@',
      'team@', 'support@'], lambda t: contains(sender, t)))
    + CASE WHEN contains(sender, 'noreply') OR contains(sender, 'no-reply') THEN 3 ELSE 0 END
    + CASE WHEN contains(content, 'unsubscribe') THEN 3 ELSE 0 END
    + CASE WHEN len(regexp_extract_all(content, '<[^>]+>')) > 50 THEN 2 ELSE 0 END AS score
  FROM m
)
SELECT email_id, CAST(score AS BIGINT) AS score, score >= 3 AND coalesce(html_content, '') <> '' AS is_marketing FROM s
