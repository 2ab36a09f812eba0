-- Annotated brands per domain.
SELECT brand_name, sender_domain, count(*) AS emails,
  min(processing_timestamp) AT TIME ZONE 'UTC' AS first_seen, max(processing_timestamp) AT TIME ZONE 'UTC' AS last_seen,
  round(avg(coalesce(design_quality_score, 0)), 1) AS avg_design,
  round(avg(coalesce(professional_score, 0)), 1) AS avg_professional
FROM legacy_analyses
WHERE brand_name IS NOT NULL AND brand_name <> '' AND brand_name <> 'unknown'
  AND sender_domain IS NOT NULL AND sender_domain <> '' AND sender_domain <> 'unknown'
GROUP BY brand_name, sender_domain
