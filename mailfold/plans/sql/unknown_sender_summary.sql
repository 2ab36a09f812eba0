-- Mail volume from sender domains missing from the store catalogue.
WITH docs AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY
    coalesce(try_cast(replace(last_updated_at, 'Z', '') AS TIMESTAMP), TIMESTAMP '0001-01-01') DESC,
    platform_domain DESC NULLS LAST, estimated_sales_yearly DESC NULLS LAST, merchant_name DESC NULLS LAST) AS rn
  FROM store_docs
), keys AS (
  SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(lower(trim(platform_domain)), '^https?://', ''), '^www\.', ''), '/$', '') AS k
  FROM docs WHERE rn = 1 AND platform_domain IS NOT NULL
), counts AS (
  SELECT lower(trim(sender_domain)) AS d, count(*) AS n FROM emails
  WHERE sender_domain IS NOT NULL AND lower(trim(sender_domain)) <> '' GROUP BY 1
), unknown AS (
  SELECT * FROM counts WHERE regexp_replace(regexp_replace(regexp_replace(d, '^https?://', ''), '^www\.', ''), '/$', '') NOT IN (SELECT k FROM keys)
)
SELECT count(*) AS domains, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_emails, round(avg(n), 1) AS avg_emails,
       max(n) AS max_emails FROM unknown
