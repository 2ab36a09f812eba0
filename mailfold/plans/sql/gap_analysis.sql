-- Signups against the brands that send mail: matched pairs, silent signups and untracked senders.
WITH senders AS (
  SELECT brand_name AS sender_brand, sender_domain, count(*) AS emails, max(processing_timestamp) AS last_seen
  FROM legacy_analyses WHERE brand_name IS NOT NULL AND brand_name <> '' GROUP BY brand_name, sender_domain
), signups_n AS (
  SELECT *, row_number() OVER () AS rid FROM signups
), senders_n AS (
  SELECT *, row_number() OVER () AS gid FROM senders
), pairs AS (
  SELECT s.rid, g.gid FROM signups_n s JOIN senders_n g
    ON s.brand_name = g.sender_brand OR s.brand_domain = g.sender_domain
)
SELECT 'matched' AS category, s.signup_id, s.brand_name, s.brand_domain, g.sender_brand, g.sender_domain, g.emails,
  g.last_seen, CAST(date_diff('day', CAST(s.signup_date AS DATE), DATE '2024-07-01') AS INTEGER) AS days_since_signup
FROM pairs p JOIN signups_n s USING (rid) JOIN senders_n g USING (gid)
UNION ALL
SELECT 'no_emails_received', s.signup_id, s.brand_name, s.brand_domain, NULL, NULL, 0, NULL,
  CAST(date_diff('day', CAST(s.signup_date AS DATE), DATE '2024-07-01') AS INTEGER)
FROM signups_n s WHERE s.total_emails_received = 0 AND s.rid NOT IN (SELECT rid FROM pairs)
UNION ALL
SELECT 'emails_not_in_analysis', NULL, NULL, NULL, g.sender_brand, g.sender_domain, g.emails, g.last_seen, NULL
FROM senders_n g WHERE g.gid NOT IN (SELECT gid FROM pairs)
