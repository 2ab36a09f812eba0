-- Every kept href of each message's HTML with anchor text, host and tracking flag.
WITH e AS (
  SELECT email_id, html_content AS h FROM emails
), found AS (
  SELECT email_id, h,
    list_transform(regexp_extract_all(coalesce(h, ''), '(?i)href=("[^"]*"|''[^'']*'')', 1), lambda r: substr(r, 2, length(r) - 2)) AS raw,
    list_transform(regexp_extract_all(coalesce(h, ''), '(?i)<a\b[^>]*?href=("[^"]*"|''[^'']*'')[^>]*>([^<]*)</a>', 1), lambda r: substr(r, 2, length(r) - 2)) AS anchor_urls,
    regexp_extract_all(coalesce(h, ''), '(?i)<a\b[^>]*?href=("[^"]*"|''[^'']*'')[^>]*>([^<]*)</a>', 2) AS anchor_texts
  FROM e
), kept AS (
  SELECT email_id, anchor_urls, anchor_texts,
    list_filter(raw, lambda u: NOT (starts_with(u, '#') OR starts_with(u, 'mailto:') OR starts_with(u, 'tel:'))) AS urls
  FROM found
), links AS (
  SELECT email_id, anchor_urls, anchor_texts, urls, unnest(range(len(urls))) AS position FROM kept
), extracted AS (
  SELECT email_id, CAST(position AS INTEGER) AS position, urls[position + 1] AS url,
    coalesce(regexp_replace(anchor_texts[list_position(anchor_urls, urls[position + 1])],
             '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), 'Unknown') AS text,
    CASE WHEN contains(urls[position + 1], '://') THEN lower(regexp_extract(urls[position + 1], '://([^/?#]*)', 1)) END AS host,
    regexp_matches(lower(urls[position + 1]), 'klclick|klaviyo|ctrk|click|track|utm_|email|sendgrid|mailchimp|constantcontact') AS is_tracking
  FROM links
)
SELECT * FROM extracted
