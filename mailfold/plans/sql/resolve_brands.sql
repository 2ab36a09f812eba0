-- Best brand per annotated message: annotation, else domain brand, else address local part, else the domain.
WITH b AS (
  SELECT email_id, sender_email,
    regexp_replace(brand_name, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS brand_name,
    sender_domain,
    regexp_replace(regexp_replace(lower(sender_domain), '^(www|mail|email|newsletter)\.', ''),
                   '\.(com|org|net|io|co\.uk|gov)$', '') AS d,
    split_part(sender_email, '@', 1) AS local_part
  FROM legacy_analyses
), c AS (
  SELECT *, translate(CASE WHEN contains(d, '.') THEN string_split(d, '.')[-2] ELSE d END, '-_', '  ') AS dl,
    translate(local_part, '._', '  ') AS ll
  FROM b
), t AS (
  SELECT *,
    array_to_string(list_transform(range(1, length(dl) + 1), lambda i:
      CASE WHEN i = 1 OR NOT regexp_matches(substr(dl, i - 1, 1), '^\p{L}$') THEN upper(substr(dl, i, 1))
           ELSE lower(substr(dl, i, 1)) END), '') AS domain_brand,
    array_to_string(list_transform(range(1, length(ll) + 1), lambda i:
      CASE WHEN i = 1 OR NOT regexp_matches(substr(ll, i - 1, 1), '^\p{L}$') THEN upper(substr(ll, i, 1))
           ELSE lower(substr(ll, i, 1)) END), '') AS local_brand
  FROM c
), picks AS (
  SELECT email_id, sender_email,
    CASE WHEN brand_name IS NOT NULL AND brand_name <> '' AND brand_name <> 'unknown' THEN brand_name END AS p1,
    CASE WHEN length(domain_brand) > 2 THEN domain_brand END AS p2,
    CASE WHEN local_part IS NOT NULL AND local_part <> ''
          AND local_part NOT IN ('no-reply', 'noreply', 'info', 'hello', 'hi', 'team', 'support') THEN local_brand END AS p3,
    CASE WHEN sender_domain <> '' THEN sender_domain END AS p4
  FROM t
)
SELECT email_id, sender_email, coalesce(p1, p2, p3, p4) AS brand,
  CASE WHEN p1 IS NOT NULL THEN 'annotation' WHEN p2 IS NOT NULL THEN 'domain' WHEN p3 IS NOT NULL THEN 'local'
       ELSE 'raw' END AS source
FROM picks
