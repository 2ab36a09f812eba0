-- Error type and family of every failed log line.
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
SELECT source_file, line_no, domain,
  CASE WHEN contains(error, 'timeout') OR contains(error, 'Timeout') THEN 'navigation_timeout'
       WHEN contains(error, 'net::ERR_') THEN 'network_error'
       WHEN contains(error, 'Navigation failed') THEN 'navigation_error'
       WHEN contains(error, 'Session') THEN 'session_error'
       ELSE 'unknown_error' END AS error_type,
  CASE WHEN contains(error, 'session') OR contains(error, '410 Gone') THEN 'session'
       WHEN contains(reason, 'form') OR contains(reason, 'submission') THEN 'form'
       ELSE 'other' END AS family
FROM parsed WHERE NOT success
