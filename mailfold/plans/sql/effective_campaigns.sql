-- Legacy annotations scoring at least seven, recovering a missing score from the response text.
WITH s AS (
  SELECT email_id, brand_name,
    CASE WHEN design_quality_score IS NULL OR design_quality_score = 0
         THEN coalesce(try_cast(nullif(regexp_extract(coalesce(gpt_analysis, ''), '"design_quality_score":\s*(\d+)', 1), '') AS BIGINT), 0)
         ELSE design_quality_score END AS score
  FROM legacy_analyses)
SELECT * FROM s WHERE score >= 7
