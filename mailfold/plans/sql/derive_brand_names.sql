-- Display brand of each distinct sender domain: first label without www. and a mail prefix, title-cased.
WITH d AS (
  SELECT DISTINCT sender_domain FROM emails WHERE sender_domain IS NOT NULL
), label AS (
  SELECT sender_domain,
    regexp_replace(split_part(replace(sender_domain, 'www.', ''), '.', 1), '^(mail|email|newsletter|noreply|no-reply)', '') AS b
  FROM d
), trimmed AS (
  SELECT sender_domain, CASE WHEN b = '' THEN NULL ELSE trim(b, '-') END AS b FROM label
)
SELECT sender_domain,
  CASE WHEN b IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(b) + 1), lambda i:
    CASE WHEN i = 1 OR NOT regexp_matches(substr(b, i - 1, 1), '^\p{L}$') THEN upper(substr(b, i, 1))
         ELSE lower(substr(b, i, 1)) END), '') END AS brand_name
FROM trimmed
