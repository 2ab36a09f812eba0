-- Progress of a signup run as of 2024-07-01: volumes, success rate, rate per minute and time remaining.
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
, totals AS (
  SELECT count(*) AS processed, count(*) FILTER (WHERE success) AS succeeded,
    count(*) FILTER (WHERE NOT success) AS failed, count(DISTINCT domain) AS domains,
    floor((epoch(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch(min(ts))) / 60.0 + 0.5) AS minutes,
    (SELECT count(DISTINCT domain) FROM parsed) AS total
  FROM parsed
)
SELECT processed, succeeded, failed,
  CASE WHEN processed = 0 THEN 0.0 ELSE floor(1000.0 * succeeded / processed + 0.5) / 10 END AS success_pct,
  domains, processed / greatest(coalesce(minutes, 0), 1) AS rate,
  CASE WHEN total - domains <= 0 THEN 0
       ELSE CAST(round((total - domains) / greatest(processed / greatest(coalesce(minutes, 0), 1), 1)) AS BIGINT) END AS eta_minutes
FROM totals
