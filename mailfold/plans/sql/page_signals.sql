-- Signup-form evidence in every stored page: forms, inputs, buttons, platforms, captcha and wording.
WITH p AS (
  SELECT domain, url, coalesce(html, '') AS h, lower(coalesce(html, '')) AS lh,
    regexp_extract_all(coalesce(html, ''), '(?i)<input\b[^>]*>') AS inputs
  FROM signup_pages
), c AS (
  SELECT domain, url, h, lh,
    CAST(len(regexp_extract_all(h, '(?i)<form\b')) AS BIGINT) AS forms,
    CAST(len(list_filter(inputs, lambda t: regexp_matches(t, '(?i)type\s*=\s*["'']?email')
      OR regexp_matches(t, '(?i)(name|id|placeholder)\s*=\s*["''][^"'']*email'))) AS BIGINT) AS email_inputs,
    CAST(len(list_filter(inputs, lambda t: regexp_matches(t, '(?i)type\s*=\s*["'']?text["''\s/>]'))) AS BIGINT) AS text_inputs,
    CAST(len(regexp_extract_all(h, '(?i)<button\b')) + len(list_filter(inputs, lambda t: regexp_matches(t, '(?i)type\s*=\s*["'']?submit'))) AS BIGINT) AS buttons
  FROM p
)
SELECT domain, url, forms, email_inputs, text_inputs, buttons,
  list_filter(['klaviyo', 'mailchimp', 'omnisend', 'privy', 'shopify', 'yotpo'], lambda n: contains(lh, n)) AS platforms,
  contains(h, 'captcha') AS has_captcha,
  regexp_matches(lh, 'newsletter|subscribe|signup|sign up|join') AS has_signup_words,
  regexp_matches(lh, 'thank you|thanks|subscribed|signed up|welcome|confirm|check your email|success') AS has_success_words,
  CASE WHEN email_inputs + text_inputs = 0 THEN 'no_forms_found' ELSE 'forms_found' END AS status
FROM c
