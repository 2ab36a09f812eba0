-- The twelve scalar annotation attributes of every analysis; a field of the wrong type is NULL alone.
-- Strict JSON: DuckDB's reader accepts trailing commas, which a strict parser rejects.
WITH p AS (
  SELECT email_id, gpt_analysis AS g, coalesce(json_valid(gpt_analysis) AND NOT regexp_matches(gpt_analysis, ',\s*[\]}]'), false) AS ok FROM analyses
)
SELECT email_id,
  CASE WHEN ok AND json_type(g, '$.flow_vs_campaign') = 'VARCHAR' THEN json_extract_string(g, '$.flow_vs_campaign') END AS flow_vs_campaign,
  CASE WHEN ok AND json_type(g, '$.flow_type') = 'VARCHAR' THEN json_extract_string(g, '$.flow_type') END AS flow_type,
  CASE WHEN ok AND json_type(g, '$.campaign_theme') = 'VARCHAR' THEN json_extract_string(g, '$.campaign_theme') END AS campaign_theme,
  CASE WHEN ok AND json_type(g, '$.event_or_seasonality') = 'VARCHAR' THEN json_extract_string(g, '$.event_or_seasonality') END AS event_or_seasonality,
  CASE WHEN ok AND json_type(g, '$.discount_percent') = 'VARCHAR' THEN json_extract_string(g, '$.discount_percent') END AS discount_percent,
  CASE WHEN ok AND json_type(g, '$.design_level') = 'VARCHAR' THEN json_extract_string(g, '$.design_level') END AS design_level,
  CASE WHEN ok AND json_type(g, '$.emotional_tone') = 'VARCHAR' THEN json_extract_string(g, '$.emotional_tone') END AS emotional_tone,
  CASE WHEN ok AND json_type(g, '$.image_vs_text_ratio') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(g, '$.image_vs_text_ratio') AS DOUBLE) END AS image_vs_text_ratio,
  CASE WHEN ok AND json_type(g, '$.num_products_featured') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(g, '$.num_products_featured') AS BIGINT) END AS num_products_featured,
  CASE WHEN ok AND json_type(g, '$.unsubscribe_visible') = 'BOOLEAN' THEN CAST(json_extract(g, '$.unsubscribe_visible') AS BOOLEAN) END AS unsubscribe_visible,
  CASE WHEN ok AND json_type(g, '$.personalization_used') = 'BOOLEAN' THEN CAST(json_extract(g, '$.personalization_used') AS BOOLEAN) END AS personalization_used,
  CASE WHEN ok AND json_type(g, '$.social_proof_used') = 'BOOLEAN' THEN CAST(json_extract(g, '$.social_proof_used') AS BOOLEAN) END AS social_proof_used
FROM p
