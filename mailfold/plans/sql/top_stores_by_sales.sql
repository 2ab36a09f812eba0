-- The largest current catalogue stores by yearly sales (cents), ranked.
WITH latest AS (
  SELECT name AS store_id, merchant_name, estimated_sales_yearly FROM store_docs WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY try_cast(last_updated_at AS TIMESTAMPTZ) DESC NULLS LAST,
    platform_domain DESC NULLS LAST, estimated_sales_yearly DESC NULLS LAST, merchant_name DESC NULLS LAST) = 1
)
SELECT store_id, merchant_name, estimated_sales_yearly,
  CAST(row_number() OVER (ORDER BY estimated_sales_yearly DESC, store_id) AS INTEGER) AS rank
FROM latest WHERE estimated_sales_yearly IS NOT NULL
ORDER BY estimated_sales_yearly DESC, store_id LIMIT 10000
