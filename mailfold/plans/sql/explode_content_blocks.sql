-- One row per visual content block of every annotation whose stored JSON parses.
WITH docs AS (
  SELECT email_id, json_extract(gpt_analysis, '$.visual_content') AS vc FROM analyses
  -- Strict JSON: DuckDB's reader accepts trailing commas, which a strict parser rejects.
  WHERE json_valid(gpt_analysis) AND NOT regexp_matches(gpt_analysis, ',\s*[\]}]') AND json_type(json_extract(gpt_analysis, '$.visual_content')) = 'ARRAY'
), blocks AS (
  SELECT email_id, unnest(range(CAST(json_array_length(vc) AS BIGINT))) AS position, vc FROM docs
), el AS (SELECT email_id, position, json_extract(vc, '$[' || position || ']') AS b FROM blocks)
SELECT email_id, CAST(position AS INTEGER) AS position,
  CASE WHEN json_type(b, '$.block_index') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.block_index') AS BIGINT) END AS block_index,
  CASE WHEN json_type(b, '$.role') = 'VARCHAR' THEN json_extract_string(b, '$.role') END AS role,
  CASE WHEN json_type(b, '$.style') = 'VARCHAR' THEN json_extract_string(b, '$.style') END AS style,
  CASE WHEN json_type(b, '$.desc') = 'VARCHAR' THEN json_extract_string(b, '$.desc') END AS "desc",
  CASE WHEN json_type(b, '$.copy') = 'VARCHAR' THEN json_extract_string(b, '$.copy') END AS copy,
  CASE WHEN json_type(b, '$.cta') = 'VARCHAR' THEN json_extract_string(b, '$.cta') END AS cta,
  CASE WHEN json_type(b, '$.has_image') = 'BOOLEAN' THEN CAST(json_extract(b, '$.has_image') AS BOOLEAN) END AS has_image,
  CASE WHEN json_type(b, '$.has_button') = 'BOOLEAN' THEN CAST(json_extract(b, '$.has_button') AS BOOLEAN) END AS has_button,
  CASE WHEN json_type(b, '$.columns') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.columns') AS BIGINT) END AS columns
FROM el
