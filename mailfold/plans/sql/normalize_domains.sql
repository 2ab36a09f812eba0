-- Comparison key, compare key, site URL and link URL of every listed domain, with a change flag.
WITH t AS (
  SELECT domain, regexp_replace(domain, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS v FROM signup_list WHERE domain IS NOT NULL
), k AS (
  SELECT domain, v, regexp_replace(regexp_replace(lower(v), '^https?://', ''), '^www\.', '') AS base FROM t
)
SELECT domain, regexp_replace(base, '/$', '') AS key, regexp_replace(base, '/+$', '') AS compare,
  CASE WHEN v = '' THEN '' ELSE 'https://' || regexp_replace(regexp_replace(base, '/+$', ''), '/.*$', '') END AS site,
  CASE WHEN v = '' THEN '' ELSE regexp_replace(CASE WHEN starts_with(lower(v), 'http') THEN v ELSE 'https://' || v END, '^(https?://)www\.', '\1', 'i') END AS url,
  CASE WHEN regexp_replace(base, '/$', '') <> domain THEN 'CHANGED' ELSE 'NO_CHANGE' END AS key_status
FROM k
