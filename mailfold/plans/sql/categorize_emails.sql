-- Marketing, cold email or warm-up, from marketing evidence against outreach wording.
WITH m AS (
  SELECT email_id, coalesce(sender_email, '') AS raw_sender, lower(coalesce(sender_email, '')) AS sender,
    lower(coalesce(text_content, '') || ' ' || coalesce(html_content, '')) AS content,
    lower(coalesce(html_content, '')) AS html
  FROM emails
), s AS (
  SELECT email_id, raw_sender,
    len(list_filter(['unsubscribe', 'newsletter', 'promotion', 'discount', 'offer', 'sale', 'deal', 'limited time',
      'exclusive', 'free shipping', 'thank you for signing up', 'welcome', 'get started', 'click here', 'shop now',
      'learn more', 'special offer', 'save money', 'don''t miss', 'act now', 'expires'], lambda t: contains(content, t)))
    + 2 * len(list_filter(['noreply', 'newsletter', 'marketing', 'promo', 'offers', 'notifications', 'hello@', 'hi@',
      'team@', 'support@'], lambda t: contains(sender, t)))
    + CASE WHEN contains(content, 'unsubscribe') THEN 3 ELSE 0 END
    + CASE WHEN len(regexp_extract_all(html, '<[^>]+>')) > 50 THEN 2 ELSE 0 END AS m,
    len(list_filter(['reaching out', 'quick question', 'partnership', 'collaboration', 'opportunity', 'connect',
      'interested in', 'following up', 'touching base', 'hope this finds you well'], lambda t: contains(content, t)))
    + CASE WHEN regexp_matches(content, '(^|[^\p{L}\p{N}_])(hi|hello)\s+[\p{L}\p{N}_]') THEN 1 ELSE 0 END AS c
  FROM m
)
SELECT email_id, CAST(m AS BIGINT) AS marketing_score, CAST(c AS BIGINT) AS cold_score,
  CASE WHEN m >= 3 THEN 'marketing' WHEN c >= 2 THEN 'cold_email' WHEN regexp_matches(raw_sender, 'no-?reply') THEN 'marketing'
       WHEN m > c THEN 'marketing' WHEN c > 0 THEN 'cold_email' ELSE 'warmup' END AS category
FROM s
