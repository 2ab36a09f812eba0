-- Per message: link and tracking-link counts, body sizes, HTML flag and a short preview.
WITH found AS (
  SELECT email_id, text_content, html_content,
    list_filter(list_transform(regexp_extract_all(coalesce(html_content, ''), '(?i)href=("[^"]*"|''[^'']*'')', 1),
                               lambda r: substr(r, 2, length(r) - 2)),
                lambda u: NOT (starts_with(u, '#') OR starts_with(u, 'mailto:') OR starts_with(u, 'tel:'))) AS urls
  FROM emails
)
SELECT email_id, CAST(len(urls) AS BIGINT) AS total_links,
  CAST(len(list_filter(urls, lambda u: regexp_matches(lower(u),
    'klclick|klaviyo|ctrk|click|track|utm_|email|sendgrid|mailchimp|constantcontact'))) AS BIGINT) AS tracking_links,
  CAST(coalesce(length(text_content), 0) AS BIGINT) AS text_length,
  CAST(coalesce(length(html_content), 0) AS BIGINT) AS html_length,
  coalesce(length(html_content), 0) > 0 AS has_html,
  CASE WHEN coalesce(text_content, '') <> '' THEN substr(text_content, 1, 200) || '...'
       WHEN coalesce(html_content, '') <> '' THEN substr(html_content, 1, 200) || '...' END AS preview
FROM found
