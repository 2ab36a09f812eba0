-- The five most common failure reasons with their share of failed lines.
WITH objects AS (
  SELECT source_file, line_no, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM attempt_logs
), lines AS (
  SELECT source_file, line_no,
    CASE WHEN starts_with(regexp_extract(source_file, '([^/]*)$', 1), 'successful_') THEN true
         WHEN starts_with(regexp_extract(source_file, '([^/]*)$', 1), 'failed_') THEN false END AS success,
    date_trunc('second', try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ)) AS ts,
    nullif(regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(lower(json_extract_string(j, '$.domain')), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'),
      '^https?://', ''), '^www\.', ''), '/+$', ''), '') AS domain,
    json_extract_string(j, '$.reason') AS reason, json_extract_string(j, '$.error') AS error,
    json_extract_string(j, '$.details') AS details
  FROM objects WHERE j IS NOT NULL
), parsed AS (
  SELECT * FROM lines WHERE ts IS NOT NULL AND domain IS NOT NULL
)
, failed AS (SELECT coalesce(nullif(reason, ''), 'unknown') AS reason FROM parsed WHERE NOT success)
SELECT reason, count(*) AS failures,
  floor(1000.0 * count(*) / (SELECT count(*) FROM failed) + 0.5) / 10 AS pct
FROM failed GROUP BY reason ORDER BY failures DESC, reason LIMIT 5
