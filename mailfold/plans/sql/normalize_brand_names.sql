-- Brand names normalised for matching: lower and strip, one legal suffix, punctuation, spacing.
WITH s1 AS (
  SELECT brand_name,
    regexp_replace(lower(brand_name), '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS v
  FROM signup_list
), s2 AS (
  SELECT brand_name, regexp_replace(v, '[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+(inc|llc|ltd|corp|company|co\.|co)$', '') AS v FROM s1
), s3 AS (
  SELECT brand_name, regexp_replace(v, '[^\p{L}\p{N}_\s\v\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS v FROM s2
)
SELECT brand_name,
  regexp_replace(regexp_replace(v, '[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS normalized
FROM s3
