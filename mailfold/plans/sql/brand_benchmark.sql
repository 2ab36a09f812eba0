-- Each store's campaigns beside those of the stores in the same revenue band.
-- Strict JSON: DuckDB's reader accepts trailing commas, which a strict parser rejects.
WITH a AS (
  SELECT email_id, screenshot_url, gpt_analysis FROM analyses WHERE screenshot_url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY analysis_timestamp DESC NULLS LAST, screenshot_url DESC,
    gpt_analysis DESC NULLS LAST) = 1
), m AS (
  SELECT email_id, sender_email, sender_domain, subject, date_received FROM emails
  WHERE email_id IN (SELECT email_id FROM a WHERE email_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY processed_at DESC NULLS LAST, sender_email DESC NULLS LAST,
    sender_domain DESC NULLS LAST, subject DESC NULLS LAST, date_received DESC NULLS LAST) = 1
), stores AS (
  SELECT name AS store_id, merchant_name, estimated_sales_yearly, description, about_us, location, state, country_code
  FROM store_docs WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY try_cast(last_updated_at AS TIMESTAMPTZ) DESC NULLS LAST,
    platform_domain DESC NULLS LAST, estimated_sales_yearly DESC NULLS LAST, merchant_name DESC NULLS LAST) = 1
), domains AS (
  SELECT DISTINCT sender_domain FROM m WHERE sender_domain IS NOT NULL
), cand AS (
  SELECT d.sender_domain, s.store_id, 1 AS pref FROM domains d JOIN stores s ON lower(s.store_id) = d.sender_domain
  UNION ALL
  SELECT d.sender_domain, s.store_id, 2 FROM domains d JOIN stores s ON lower(s.store_id) = regexp_replace(d.sender_domain, '^www\.', '')
  UNION ALL
  SELECT d.sender_domain, s.store_id, 3 FROM domains d JOIN stores s ON lower(s.store_id) = 'www.' || d.sender_domain
), owner AS (
  SELECT sender_domain, arg_min(store_id, struct_pack(p := pref, s := store_id)) AS store_id FROM cand GROUP BY sender_domain
), joined AS (
  SELECT a.email_id, m.sender_email, m.sender_domain, m.subject, m.date_received, a.screenshot_url,
    coalesce(s.merchant_name, m.sender_domain) AS brand, o.store_id, s.estimated_sales_yearly AS estimated_revenue,
    a.gpt_analysis AS g, coalesce(json_valid(gpt_analysis) AND NOT regexp_matches(gpt_analysis, ',\s*[\]}]'), false) AS ok, a.gpt_analysis
  FROM a LEFT JOIN m ON m.email_id = a.email_id
  LEFT JOIN owner o ON o.sender_domain = m.sender_domain LEFT JOIN stores s ON s.store_id = o.store_id
), mart AS (
  SELECT email_id, sender_email, sender_domain, subject, date_received, screenshot_url, brand, store_id,
    estimated_revenue, CASE WHEN ok AND json_type(g, '$.campaign_theme') = 'VARCHAR' THEN json_extract_string(g, '$.campaign_theme') END AS campaign_theme, CASE WHEN ok AND json_type(g, '$.design_level') = 'VARCHAR' THEN json_extract_string(g, '$.design_level') END AS design_level, CASE WHEN ok AND json_type(g, '$.emotional_tone') = 'VARCHAR' THEN json_extract_string(g, '$.emotional_tone') END AS emotional_tone,
    CASE WHEN ok AND json_type(g, '$.image_vs_text_ratio') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(g, '$.image_vs_text_ratio') AS DOUBLE) END AS image_vs_text_ratio, CASE WHEN ok AND json_type(g, '$.num_products_featured') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(g, '$.num_products_featured') AS BIGINT) END AS num_products_featured, CASE WHEN ok AND json_type(g, '$.personalization_used') = 'BOOLEAN' THEN CAST(json_extract(g, '$.personalization_used') AS BOOLEAN) END AS personalization_used, gpt_analysis,
    CASE WHEN ok AND json_type(g, '$.flow_vs_campaign') = 'VARCHAR' THEN json_extract_string(g, '$.flow_vs_campaign') END AS flow_vs_campaign, CASE WHEN ok AND json_type(g, '$.discount_percent') = 'VARCHAR' THEN json_extract_string(g, '$.discount_percent') END AS discount_percent
  FROM joined
), own AS (
  SELECT store_id, CASE WHEN NOT coalesce(estimated_revenue, 0) > 0 THEN NULL WHEN estimated_revenue < 10000000 THEN '< $100K' WHEN estimated_revenue < 50000000 THEN '$100K - $500K'
    WHEN estimated_revenue < 100000000 THEN '$500K - $1M' WHEN estimated_revenue < 500000000 THEN '$1M - $5M' WHEN estimated_revenue < 1000000000 THEN '$5M - $10M'
    WHEN estimated_revenue < 5000000000 THEN '$10M - $50M' ELSE '$50M+' END AS revenue_band, count(*) AS campaigns,
    avg(CAST(nullif(regexp_extract(discount_percent, '^([0-9]+)', 1), '') AS BIGINT)) AS avg_discount,
    count(*) FILTER (personalization_used) / count(*) AS personalized_share
  FROM mart WHERE store_id IS NOT NULL AND estimated_revenue > 0 GROUP BY ALL
)
SELECT *, count(*) OVER w AS peers, avg(campaigns) OVER w AS peer_campaigns, avg(avg_discount) OVER w AS peer_discount,
  avg(personalized_share) OVER w AS peer_personalized_share,
  rank() OVER (PARTITION BY revenue_band ORDER BY campaigns DESC) AS volume_rank
FROM own WINDOW w AS (PARTITION BY revenue_band)
