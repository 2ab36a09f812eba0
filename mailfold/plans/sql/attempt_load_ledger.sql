-- What becomes of every bot-log line in a load, per source file.
WITH objects AS (
  SELECT source_file, line_no, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM attempt_logs
), lines AS (
  SELECT source_file, line_no,
    CASE WHEN starts_with(regexp_extract(source_file, '([^/]*)$', 1), 'successful_') THEN true
         WHEN starts_with(regexp_extract(source_file, '([^/]*)$', 1), 'failed_') THEN false END AS success,
    json_extract_string(j, '$.email') AS email_used,
    date_trunc('second', try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ)) AS signup_timestamp,
    nullif(regexp_replace(json_extract_string(j, '$.reason'), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS reason,
    nullif(regexp_replace(json_extract_string(j, '$.error'), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS error,
    coalesce(json_extract_string(j, '$.batch'), json_extract_string(j, '$.batchNumber')) AS batch_id,
    nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(json_extract_string(j, '$.domain')), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'),
      '^https?://', ''), '^www\.', ''), '/+$', ''), '') AS domain
  FROM objects
), parsed AS (
  SELECT * FROM lines WHERE signup_timestamp IS NOT NULL AND domain IS NOT NULL
), firsts AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY domain, success ORDER BY signup_timestamp, source_file, line_no) = 1
), survivors AS (
  SELECT source_file, count(*) AS n, count(*) FILTER (EXISTS (
    SELECT 1 FROM attempts a WHERE a.domain = f.domain AND a.signup_timestamp = f.signup_timestamp)) AS known
  FROM firsts f GROUP BY source_file
), files AS (
  SELECT source_file, count(*) AS lines, count(*) FILTER (signup_timestamp IS NULL OR domain IS NULL) AS quarantined
  FROM lines GROUP BY source_file
)
SELECT source_file, lines, quarantined, lines - quarantined - coalesce(n, 0) AS repeated, coalesce(known, 0) AS known,
  coalesce(n, 0) - coalesce(known, 0) AS inserted
FROM files LEFT JOIN survivors USING (source_file)
