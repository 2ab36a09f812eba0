-- The store that most messages of each sender missing from the catalogue link to.
WITH latest AS (
  SELECT name AS store_id, regexp_replace(regexp_replace(regexp_replace(lower(trim(platform_domain)), '^https?://', ''), '^www\.', ''), '/$', '') AS k
  FROM store_docs
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY try_cast(last_updated_at AS TIMESTAMPTZ) DESC NULLS LAST,
    platform_domain DESC NULLS LAST, estimated_sales_yearly DESC NULLS LAST, merchant_name DESC NULLS LAST) = 1
), owners AS (
  SELECT k, min(store_id) AS store_id FROM latest WHERE k <> '' GROUP BY k
), mail AS (
  SELECT lower(trim(sender_domain)) AS sender_domain, email_id, html_content FROM emails
  WHERE regexp_replace(regexp_replace(regexp_replace(lower(trim(sender_domain)), '^https?://', ''), '^www\.', ''), '/$', '')
        NOT IN (SELECT k FROM latest WHERE k IS NOT NULL) AND lower(trim(sender_domain)) <> ''
), links AS (
  SELECT DISTINCT sender_domain, email_id, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host
  FROM (SELECT sender_domain, email_id, unnest(list_transform(regexp_extract_all(coalesce(html_content, ''), '(?i)href=("[^"]*"|''[^'']*'')', 1),
          lambda r: substr(r, 2, length(r) - 2))) AS url FROM mail)
  WHERE contains(url, '://') AND NOT (starts_with(url, '#') OR starts_with(url, 'mailto:') OR starts_with(url, 'tel:'))
), led AS (
  SELECT h.host, arg_max(o.store_id, length(o.k)) AS store_id
  FROM (SELECT DISTINCT host FROM links) h JOIN owners o ON h.host = o.k OR ends_with(h.host, '.' || o.k)
  GROUP BY h.host
), counted AS (
  SELECT sender_domain, store_id, count(DISTINCT email_id) AS linked_emails FROM links JOIN led USING (host) GROUP BY ALL
), best AS (
  SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY sender_domain ORDER BY linked_emails DESC, store_id) = 1
)
SELECT sender_domain, store_id, linked_emails, emails, linked_emails / emails AS link_share
FROM best JOIN (SELECT sender_domain, count(DISTINCT email_id) AS emails FROM mail GROUP BY 1) USING (sender_domain)
