-- Listed domains that no bot-log line names (normalised keys), with coverage totals.
WITH listed AS (
  SELECT domain,
    regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(lower(domain), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'),
      '^https?://', ''), '^www\.', ''), '/$', '') AS k
  FROM signup_list WHERE domain IS NOT NULL AND domain <> ''
), processed AS (
  SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(lower(json_extract_string(line, '$.domain')), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'),
      '^https?://', ''), '^www\.', ''), '/$', '') AS k
  FROM attempt_logs WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), marked AS (
  SELECT domain, k IN (SELECT k FROM processed WHERE k IS NOT NULL) AS done FROM listed
)
SELECT domain, (SELECT count(*) FROM marked) AS total, (SELECT count(*) FILTER (WHERE done) FROM marked) AS processed,
  floor(10000.0 * (SELECT count(*) FILTER (WHERE done) FROM marked) / (SELECT count(*) FROM marked) + 0.5) / 100 AS pct_processed
FROM marked WHERE NOT done
