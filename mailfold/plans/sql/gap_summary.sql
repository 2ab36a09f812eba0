-- Counts of the signup gap analysis, conversion and advice flags.
WITH senders AS (
  SELECT brand_name AS sender_brand, sender_domain FROM legacy_analyses
  WHERE brand_name IS NOT NULL AND brand_name <> '' GROUP BY brand_name, sender_domain
), signups_n AS (SELECT *, row_number() OVER () AS rid FROM signups),
senders_n AS (SELECT *, row_number() OVER () AS gid FROM senders),
pairs AS (
  SELECT s.rid, g.gid FROM signups_n s JOIN senders_n g ON s.brand_name = g.sender_brand OR s.brand_domain = g.sender_domain
), c AS (
  SELECT (SELECT count(*) FROM pairs) AS matched,
    (SELECT count(*) FROM signups_n WHERE total_emails_received = 0 AND rid NOT IN (SELECT rid FROM pairs)) AS silent,
    (SELECT count(*) FROM senders_n WHERE gid NOT IN (SELECT gid FROM pairs)) AS untracked
)
SELECT matched, silent, untracked, 100.0 * matched / greatest(1, matched + silent) AS conversion,
  silent > 0 AS advise_follow_up, untracked > 0 AS advise_track,
  floor(100.0 * matched / greatest(1, matched + silent) + 0.5) < 70 AS advise_review
FROM c
