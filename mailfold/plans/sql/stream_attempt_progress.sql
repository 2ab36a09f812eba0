-- Activity sessions of the bot logs: a gap of more than five minutes starts a new session.
WITH objects AS (
  SELECT source_file, line_no, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM attempt_logs
), lines AS (
  SELECT source_file, line_no,
    CASE WHEN starts_with(regexp_extract(source_file, '([^/]*)$', 1), 'successful_') THEN true
         WHEN starts_with(regexp_extract(source_file, '([^/]*)$', 1), 'failed_') THEN false END AS success,
    date_trunc('second', try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ)) AS ts,
    nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(json_extract_string(j, '$.domain')), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'),
      '^https?://', ''), '^www\.', ''), '/+$', ''), '') AS domain,
    nullif(regexp_replace(json_extract_string(j, '$.error'), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS error,
    json_extract_string(j, '$.details') AS details
  FROM objects WHERE j IS NOT NULL
), parsed AS (
  SELECT * FROM lines WHERE ts IS NOT NULL AND domain IS NOT NULL
)
, gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER (ORDER BY ts) IS NULL OR ts - lag(ts) OVER (ORDER BY ts) > INTERVAL 5 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM parsed
), numbered AS (
  SELECT *, sum(starts) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM gaps
)
SELECT min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end, count(*) AS attempts,
  count(*) FILTER (WHERE success) AS successes, count(*) FILTER (WHERE NOT success) AS failures,
  count(DISTINCT domain) AS domains
FROM numbered GROUP BY session
