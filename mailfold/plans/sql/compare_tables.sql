-- Audit before the merge: rows and sorted column names of the attempts table and of the loaded log rows,
-- and how many log rows' (domain, signup_timestamp) already occur in attempts.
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
  FROM objects WHERE j IS NOT NULL
), parsed AS (
  SELECT * FROM lines WHERE signup_timestamp IS NOT NULL AND domain IS NOT NULL
), firsts AS (
  SELECT domain, success, email_used, signup_timestamp,
    CASE WHEN NOT success THEN coalesce(reason, error) ELSE error END AS error_message, batch_id
  FROM parsed
  QUALIFY row_number() OVER (PARTITION BY domain, success ORDER BY signup_timestamp, source_file, line_no) = 1
)
, collisions AS (
  SELECT count(*) AS n FROM firsts f
  WHERE EXISTS (SELECT 1 FROM attempts a WHERE a.domain = f.domain AND a.signup_timestamp = f.signup_timestamp)
)
SELECT 'attempts' AS side, (SELECT count(*) FROM attempts) AS rows,
  (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM information_schema.columns WHERE table_name = 'attempts') AS columns,
  (SELECT n FROM collisions) AS collisions
UNION ALL
SELECT 'logs', (SELECT count(*) FROM firsts),
  'batch_id,domain,email_used,error_message,signup_timestamp,source_file,success', (SELECT n FROM collisions)
