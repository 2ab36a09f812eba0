-- Spreadsheet signups matched to annotated brands by brand key, else domain key; plus untracked brands.
WITH profile AS (
  SELECT brand_name, sender_domain, count(*) AS emails FROM legacy_analyses
  WHERE brand_name IS NOT NULL AND brand_name <> '' AND brand_name <> 'unknown'
    AND sender_domain IS NOT NULL AND sender_domain <> '' AND sender_domain <> 'unknown'
  GROUP BY brand_name, sender_domain
), pkeys AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(brand_name), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+(inc|llc|ltd|corp|company|co\.|co)$', ''), '[^\p{L}\p{N}_\s\v\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS bkey, regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(sender_domain), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^https?://', ''), '^www\.', ''), '/+$', '') AS dkey FROM profile
), lookup AS (
  SELECT key, arg_min(brand_name, struct_pack(e := emails, b := brand_name, d := sender_domain)) AS pb,
    arg_min(sender_domain, struct_pack(e := emails, b := brand_name, d := sender_domain)) AS pd
  FROM (SELECT bkey AS key, emails, brand_name, sender_domain FROM pkeys
        UNION ALL SELECT dkey, emails, brand_name, sender_domain FROM pkeys)
  GROUP BY key
), sheet AS (
  SELECT regexp_replace(brand_name, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS signup_brand, regexp_replace(domain, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS signup_domain FROM signup_list
), listed AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(signup_brand), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+(inc|llc|ltd|corp|company|co\.|co)$', ''), '[^\p{L}\p{N}_\s\v\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS bkey, regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(signup_domain), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '^https?://', ''), '^www\.', ''), '/+$', '') AS dkey FROM sheet
  WHERE signup_brand IS NOT NULL AND signup_brand <> '' AND signup_domain IS NOT NULL AND signup_domain <> ''
), matched AS (
  SELECT l.signup_brand, l.signup_domain,
    CASE WHEN b.key IS NOT NULL THEN 'brand' WHEN d.key IS NOT NULL THEN 'domain' ELSE 'none' END AS match_type,
    CASE WHEN b.key IS NOT NULL THEN b.pb ELSE d.pb END AS profile_brand,
    CASE WHEN b.key IS NOT NULL THEN b.pd ELSE d.pd END AS profile_domain
  FROM listed l LEFT JOIN lookup b ON b.key = l.bkey LEFT JOIN lookup d ON d.key = l.dkey
), untracked AS (
  SELECT NULL AS signup_brand, NULL AS signup_domain, 'untracked' AS match_type, brand_name AS profile_brand,
    sender_domain AS profile_domain
  FROM pkeys p
  WHERE p.bkey NOT IN (SELECT bkey FROM listed UNION SELECT dkey FROM listed)
    AND p.dkey NOT IN (SELECT bkey FROM listed UNION SELECT dkey FROM listed)
), compared AS (SELECT * FROM matched UNION ALL SELECT * FROM untracked)
SELECT * FROM compared
