-- Periods in which platform, country, revenue band and email app of a store stayed the same.
WITH docs AS (
  SELECT name AS store_id, try_cast(last_updated_at AS TIMESTAMPTZ) AS since, platform, country_code,
    CASE WHEN NOT coalesce(estimated_sales_yearly, 0) > 0 THEN NULL WHEN estimated_sales_yearly < 10000000 THEN '< $100K'
      WHEN estimated_sales_yearly < 50000000 THEN '$100K - $500K' WHEN estimated_sales_yearly < 100000000 THEN '$500K - $1M'
      WHEN estimated_sales_yearly < 500000000 THEN '$1M - $5M' WHEN estimated_sales_yearly < 1000000000 THEN '$5M - $10M'
      WHEN estimated_sales_yearly < 5000000000 THEN '$10M - $50M' ELSE '$50M+' END AS revenue_band,
    list_filter(apps, lambda x: contains(lower(coalesce(x.name, '') || coalesce(x.token, '')), 'klaviyo')) AS found,
    list_filter(technologies, lambda x: contains(lower(coalesce(x.name, '')), 'klaviyo')) AS named
  FROM store_docs
), facts AS (
  SELECT store_id, since, platform, country_code, revenue_band,
    CASE WHEN len(found) > 0 THEN coalesce(found[-1].state = 'active', false) WHEN len(named) > 0 THEN false END AS klaviyo_active
  FROM docs WHERE since IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, since ORDER BY platform DESC NULLS LAST, country_code DESC NULLS LAST,
    revenue_band DESC NULLS LAST, klaviyo_active DESC NULLS LAST) = 1
), starts AS (
  SELECT * FROM facts
  WINDOW w AS (PARTITION BY store_id ORDER BY since)
  QUALIFY lag(since) OVER w IS NULL OR platform IS DISTINCT FROM lag(platform) OVER w
    OR country_code IS DISTINCT FROM lag(country_code) OVER w OR revenue_band IS DISTINCT FROM lag(revenue_band) OVER w
    OR klaviyo_active IS DISTINCT FROM lag(klaviyo_active) OVER w
)
SELECT store_id, since AS valid_from, lead(since) OVER (PARTITION BY store_id ORDER BY since) AS valid_to, platform, country_code,
  revenue_band, klaviyo_active
FROM starts
