-- Exact, potential and unmatched counts and rates of the tiered domain matching.
WITH list AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(lower(domain), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^https?://', ''), '^www\.', ''), '/+$', '') AS entry,
    row_number() OVER (ORDER BY domain, brand_name) AS position
  FROM signup_list WHERE domain IS NOT NULL AND domain <> ''
), entries AS (SELECT * FROM list WHERE entry <> ''),
mail AS (SELECT email_id, sender_domain, row_number() OVER () AS rid FROM emails WHERE sender_domain IS NOT NULL),
scored AS (
  SELECT m.rid, e.entry, e.position,
    CASE WHEN m.sender_domain = e.entry THEN 1
         WHEN ends_with(m.sender_domain, '.' || e.entry) OR ends_with(e.entry, '.' || m.sender_domain) THEN 2
         WHEN array_to_string(string_split(m.sender_domain, '.')[-2:], '.') = array_to_string(string_split(e.entry, '.')[-2:], '.')
              AND len(string_split(m.sender_domain, '.')) >= 2 AND len(string_split(e.entry, '.')) >= 2 THEN 3 END AS tier
  FROM mail m, entries e
), best AS (
  SELECT rid, arg_min(entry, struct_pack(t := tier, p := position)) AS entry, min(tier) AS tier
  FROM scored WHERE tier IS NOT NULL GROUP BY rid
), tiered AS (
  SELECT m.email_id, m.sender_domain,
    CASE b.tier WHEN 1 THEN 'exact' WHEN 2 THEN 'subdomain' WHEN 3 THEN 'root_domain' ELSE 'no_match' END AS tier,
    b.entry AS matched_domain
  FROM mail m LEFT JOIN best b USING (rid)
)
, c AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE tier = 'exact') AS exact,
    count(*) FILTER (WHERE tier IN ('subdomain', 'root_domain')) AS potential,
    count(*) FILTER (WHERE tier = 'no_match') AS unmatched
  FROM tiered
)
SELECT total, exact, potential, unmatched,
  CASE WHEN total = 0 THEN 0.0 ELSE floor(1000.0 * exact / total + 0.5) / 10 END AS exact_pct,
  CASE WHEN total = 0 THEN 0.0 ELSE floor(1000.0 * (exact + potential) / total + 0.5) / 10 END AS combined_pct
FROM c
