-- Bot-log lines that cannot be loaded, with the first problem: not a JSON object, bad timestamp or no domain.
WITH checked AS (
  SELECT source_file, line_no, line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM attempt_logs
)
SELECT source_file, line_no, line,
  CASE WHEN j IS NULL THEN 'not a JSON object'
       WHEN try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) IS NULL THEN 'bad timestamp'
       WHEN nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(json_extract_string(j, '$.domain')), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'),
              '^https?://', ''), '^www\.', ''), '/+$', ''), '') IS NULL THEN 'no domain' END AS problem
FROM checked
WHERE j IS NULL OR try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) IS NULL
   OR nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(json_extract_string(j, '$.domain')), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'),
        '^https?://', ''), '^www\.', ''), '/+$', ''), '') IS NULL
