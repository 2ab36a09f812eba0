-- Stores with any mail per band (EXISTS form), mean dollars rounded to whole dollars.
WITH docs AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY
    coalesce(try_cast(replace(last_updated_at, 'Z', '') AS TIMESTAMP), TIMESTAMP '0001-01-01') DESC,
    platform_domain DESC NULLS LAST, estimated_sales_yearly DESC NULLS LAST, merchant_name DESC NULLS LAST) AS rn
  FROM store_docs
), stores AS (
  SELECT platform_domain, estimated_sales_yearly / 100.0 AS dollars FROM docs
  WHERE rn = 1 AND estimated_sales_yearly > 0
)
SELECT CASE WHEN dollars < 100000 THEN '< $100K' WHEN dollars < 500000 THEN '$100K - $500K'
            WHEN dollars < 1000000 THEN '$500K - $1M' WHEN dollars < 5000000 THEN '$1M - $5M'
            WHEN dollars < 10000000 THEN '$5M - $10M' WHEN dollars < 50000000 THEN '$10M - $50M'
            ELSE '$50M+' END AS revenue_band,
       CAST(CASE WHEN dollars < 100000 THEN 1 WHEN dollars < 500000 THEN 2 WHEN dollars < 1000000 THEN 3
            WHEN dollars < 5000000 THEN 4 WHEN dollars < 10000000 THEN 5 WHEN dollars < 50000000 THEN 6
            ELSE 7 END AS INTEGER) AS band_order,
       count(DISTINCT platform_domain) AS stores,
       round(avg(dollars), 0) AS avg_revenue
FROM stores s
WHERE EXISTS (SELECT 1 FROM emails e WHERE e.sender_domain = s.platform_domain
              OR e.sender_domain = 'www.' || s.platform_domain
              OR s.platform_domain = 'www.' || e.sender_domain)
GROUP BY 1, 2 ORDER BY 2
