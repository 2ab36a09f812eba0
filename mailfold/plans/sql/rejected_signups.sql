-- Spreadsheet rows that fail validation (a stripped brand, domain or address missing), with the first reason.
WITH s AS (
  SELECT regexp_replace(brand_name, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS brand_name,
    regexp_replace(domain, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS domain,
    regexp_replace(signup_email, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS signup_email, signup_date, notes
  FROM signup_list
), d AS (
  SELECT *, coalesce(try_strptime(signup_date, '%Y-%m-%d'), try_strptime(signup_date, '%m/%d/%Y'),
                     TIMESTAMP '2024-07-01 00:00:00') AS day,
    CASE WHEN brand_name IS NULL OR brand_name = '' THEN 'missing brand_name'
         WHEN domain IS NULL OR domain = '' THEN 'missing domain'
         WHEN signup_email IS NULL OR signup_email = '' THEN 'missing signup_email' END AS rejection
  FROM s
)
SELECT concat_ws('_', domain, signup_email, strftime(day, '%Y%m%d')) AS signup_id, brand_name, domain AS brand_domain,
  signup_email, day AS signup_date, 'bulk' AS signup_method, [domain] AS expected_sender_domains,
  CAST(NULL AS TIMESTAMP) AS first_email_received, CAST(0 AS BIGINT) AS total_emails_received,
  CAST(NULL AS TIMESTAMP) AS last_email_received, 'pending' AS signup_status, notes, rejection
FROM d WHERE rejection IS NOT NULL
