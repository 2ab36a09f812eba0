-- How far each catalogue store got, table by table: attempts, signups, mail and annotations of its domain.
WITH stores AS (
  SELECT name AS store_id, estimated_sales_yearly AS sales, regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(name, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '^https?://', ''), '^www\.', ''), '/$', '') AS k
  FROM store_docs
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY try_cast(last_updated_at AS TIMESTAMPTZ) DESC NULLS LAST,
    platform_domain DESC NULLS LAST, estimated_sales_yearly DESC NULLS LAST, merchant_name DESC NULLS LAST) = 1
), tried AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(domain, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '^https?://', ''), '^www\.', ''), '/$', '') AS k, count(*) AS attempts, bool_or(success) AS ok
  FROM attempts GROUP BY ALL
), signed AS (
  SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(brand_domain, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '^https?://', ''), '^www\.', ''), '/$', '') AS k FROM signups
), mail AS (
  SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(sender_domain, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '^https?://', ''), '^www\.', ''), '/$', '') AS k, email_id FROM emails
), counted AS (
  SELECT k, count(*) AS emails,
    count(*) FILTER (email_id IN (SELECT email_id FROM analyses WHERE processing_status = 'completed')) AS annotated
  FROM mail GROUP BY k
), facts AS (
  SELECT store_id, CASE WHEN NOT coalesce(sales, 0) > 0 THEN NULL WHEN sales < 10000000 THEN '< $100K' WHEN sales < 50000000 THEN '$100K - $500K'
    WHEN sales < 100000000 THEN '$500K - $1M' WHEN sales < 500000000 THEN '$1M - $5M' WHEN sales < 1000000000 THEN '$5M - $10M'
    WHEN sales < 5000000000 THEN '$10M - $50M' ELSE '$50M+' END AS revenue_band, coalesce(t.attempts, 0) AS attempts,
    coalesce(t.ok, false) OR g.k IS NOT NULL AS signed_up, coalesce(c.emails, 0) AS emails, coalesce(c.annotated, 0) AS annotated
  FROM stores s LEFT JOIN tried t ON t.k = s.k AND s.k != '' LEFT JOIN signed g ON g.k = s.k AND s.k != ''
  LEFT JOIN counted c ON c.k = s.k AND s.k != ''
)
SELECT *, CASE WHEN annotated > 0 THEN 'annotated' WHEN emails > 0 THEN 'receiving' WHEN signed_up THEN 'signed_up'
  WHEN attempts > 0 THEN 'attempted' ELSE 'catalogue' END AS stage
FROM facts
