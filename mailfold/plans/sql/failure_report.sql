-- Per failed domain: error type and last step of its latest failure, and its latest stored page's signals.
WITH objects AS (
  SELECT source_file, line_no, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM attempt_logs
), lines AS (
  SELECT source_file, line_no,
    CASE WHEN starts_with(regexp_extract(source_file, '([^/]*)$', 1), 'successful_') THEN true
         WHEN starts_with(regexp_extract(source_file, '([^/]*)$', 1), 'failed_') THEN false END AS success,
    date_trunc('second', try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ)) AS ts,
    nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(json_extract_string(j, '$.domain')), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'),
      '^https?://', ''), '^www\.', ''), '/+$', ''), '') AS domain,
    nullif(regexp_replace(json_extract_string(j, '$.error'), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS error,
    json_extract_string(j, '$.details') AS details
  FROM objects WHERE j IS NOT NULL
), parsed AS (
  SELECT * FROM lines WHERE ts IS NOT NULL AND domain IS NOT NULL
)
, latest AS (
  SELECT domain, arg_max(struct_pack(error := error, details := details), struct_pack(t := ts, f := source_file, n := line_no)) AS l
  FROM parsed WHERE NOT success GROUP BY domain
), pages AS (
  SELECT domain, fetched_at, coalesce(html, '') AS h, lower(coalesce(html, '')) AS lh,
    regexp_extract_all(coalesce(html, ''), '(?i)<input\b[^>]*>') AS inputs
  FROM signup_pages
), signals AS (
  SELECT domain, fetched_at,
    CAST(len(regexp_extract_all(h, '(?i)<form\b')) AS BIGINT) AS forms,
    CAST(len(list_filter(inputs, lambda t: regexp_matches(t, '(?i)type\s*=\s*["'']?email')
      OR regexp_matches(t, '(?i)(name|id|placeholder)\s*=\s*["''][^"'']*email'))) AS BIGINT) AS email_inputs,
    list_filter(['klaviyo', 'mailchimp', 'omnisend', 'privy', 'shopify', 'yotpo'], lambda n: contains(lh, n)) AS platforms,
    contains(h, 'captcha') AS has_captcha
  FROM pages
), newest AS (
  SELECT * FROM signals
  QUALIFY row_number() OVER (PARTITION BY domain ORDER BY fetched_at DESC NULLS LAST, forms DESC, email_inputs DESC,
                             platforms DESC, has_captcha DESC) = 1
)
SELECT l.domain,
  CASE WHEN contains(l.l.error, 'timeout') OR contains(l.l.error, 'Timeout') THEN 'navigation_timeout'
       WHEN contains(l.l.error, 'net::ERR_') THEN 'network_error'
       WHEN contains(l.l.error, 'Navigation failed') THEN 'navigation_error'
       WHEN contains(l.l.error, 'Session') THEN 'session_error'
       ELSE 'unknown_error' END AS error_type,
  n.forms, n.email_inputs, n.platforms, n.has_captcha, l.l.details AS last_step
FROM latest l LEFT JOIN newest n ON n.domain = l.domain
