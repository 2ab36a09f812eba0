-- Sender domains matching no catalogue store (by normalised key), ranked by mail volume.
WITH latest AS (
  SELECT name, platform_domain FROM store_docs WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY try_cast(last_updated_at AS TIMESTAMPTZ) DESC NULLS LAST,
    platform_domain DESC NULLS LAST, estimated_sales_yearly DESC NULLS LAST, merchant_name DESC NULLS LAST) = 1
), store_keys AS (
  SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(lower(trim(platform_domain)), '^https?://', ''), '^www\.', ''), '/$', '') AS k
  FROM latest WHERE platform_domain IS NOT NULL
), senders AS (
  SELECT lower(trim(sender_domain)) AS sender_domain, count(*) AS emails FROM emails
  WHERE sender_domain IS NOT NULL AND lower(trim(sender_domain)) <> '' GROUP BY 1
), unknown AS (
  SELECT * FROM senders
  WHERE regexp_replace(regexp_replace(regexp_replace(sender_domain, '^https?://', ''), '^www\.', ''), '/$', '')
        NOT IN (SELECT k FROM store_keys)
)
SELECT sender_domain, emails, CAST(row_number() OVER (ORDER BY emails DESC, sender_domain) AS INTEGER) AS rank
FROM unknown
