-- Revenue bands of stores that email us, written in the natural OR-join form.
WITH docs AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY
    coalesce(try_cast(replace(last_updated_at, 'Z', '') AS TIMESTAMP), TIMESTAMP '0001-01-01') DESC,
    platform_domain DESC NULLS LAST, estimated_sales_yearly DESC NULLS LAST, merchant_name DESC NULLS LAST) AS rn
  FROM store_docs
), stores AS (
  SELECT name AS store_id, platform_domain, estimated_sales_yearly FROM docs WHERE rn = 1
), bands AS (
  SELECT platform_domain, estimated_sales_yearly / 100.0 AS dollars,
    CASE WHEN estimated_sales_yearly / 100.0 < 100000 THEN '< $100K'
         WHEN estimated_sales_yearly / 100.0 < 500000 THEN '$100K - $500K'
         WHEN estimated_sales_yearly / 100.0 < 1000000 THEN '$500K - $1M'
         WHEN estimated_sales_yearly / 100.0 < 5000000 THEN '$1M - $5M'
         WHEN estimated_sales_yearly / 100.0 < 10000000 THEN '$5M - $10M'
         WHEN estimated_sales_yearly / 100.0 < 50000000 THEN '$10M - $50M'
         ELSE '$50M+' END AS revenue_band,
    CASE WHEN estimated_sales_yearly / 100.0 < 100000 THEN 1
         WHEN estimated_sales_yearly / 100.0 < 500000 THEN 2
         WHEN estimated_sales_yearly / 100.0 < 1000000 THEN 3
         WHEN estimated_sales_yearly / 100.0 < 5000000 THEN 4
         WHEN estimated_sales_yearly / 100.0 < 10000000 THEN 5
         WHEN estimated_sales_yearly / 100.0 < 50000000 THEN 6
         ELSE 7 END AS band_order
  FROM stores WHERE estimated_sales_yearly > 0
), senders AS (
  SELECT DISTINCT lower(regexp_extract(sender_email, '@(.+)', 1)) AS domain
  FROM emails WHERE sender_email IS NOT NULL AND regexp_matches(sender_email, '@.+\..+')
)
SELECT b.revenue_band, CAST(b.band_order AS INTEGER) AS band_order,
       count(DISTINCT b.platform_domain) AS stores,
       min(b.dollars) AS min_revenue, max(b.dollars) AS max_revenue, avg(b.dollars) AS avg_revenue
FROM bands b JOIN senders s
  ON lower(b.platform_domain) = s.domain
  OR lower(b.platform_domain) = 'www.' || s.domain
  OR 'www.' || lower(b.platform_domain) = s.domain
GROUP BY b.revenue_band, b.band_order
ORDER BY b.band_order
