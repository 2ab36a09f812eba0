-- Attempted domains against the signup list's domains: in both, or on one side only.
WITH l AS (SELECT DISTINCT lower(domain) AS domain FROM attempts WHERE domain IS NOT NULL),
r AS (
  SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(lower(domain), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'),
      '^https?://', ''), '^www\.', ''), '/+$', '') AS domain
  FROM signup_list WHERE domain IS NOT NULL
), r2 AS (SELECT domain FROM r WHERE domain <> '')
SELECT coalesce(l.domain, r2.domain) AS domain,
  CASE WHEN l.domain IS NOT NULL AND r2.domain IS NOT NULL THEN 'both'
       WHEN l.domain IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side
FROM l FULL OUTER JOIN r2 ON l.domain = r2.domain
