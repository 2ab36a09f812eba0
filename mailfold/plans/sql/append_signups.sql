-- The tracked signups, and one row for each new signup id of the spreadsheet.
WITH s AS (
  SELECT regexp_replace(brand_name, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS brand_name,
    regexp_replace(domain, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS domain,
    regexp_replace(signup_email, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS signup_email, signup_date, notes
  FROM signup_list
), ok AS (
  SELECT *, coalesce(try_strptime(signup_date, '%Y-%m-%d'), try_strptime(signup_date, '%m/%d/%Y'),
                     TIMESTAMP '2024-07-01 00:00:00') AS d
  FROM s WHERE brand_name <> '' AND domain <> '' AND signup_email <> ''
), accepted AS (
  SELECT domain || '_' || signup_email || '_' || strftime(d, '%Y%m%d') AS signup_id, brand_name, domain AS brand_domain,
    signup_email, d AS signup_date, 'bulk' AS signup_method, [domain] AS expected_sender_domains,
    CAST(NULL AS TIMESTAMP) AS first_email_received, CAST(0 AS BIGINT) AS total_emails_received,
    CAST(NULL AS TIMESTAMP) AS last_email_received, 'pending' AS signup_status, notes
  FROM ok
)
SELECT signup_id, brand_name, brand_domain, signup_email, signup_date, signup_method, expected_sender_domains,
  first_email_received, total_emails_received, last_email_received, signup_status, notes
FROM signups
UNION ALL
SELECT * FROM (
  SELECT * FROM accepted WHERE signup_id NOT IN (SELECT signup_id FROM signups)
  QUALIFY row_number() OVER (PARTITION BY signup_id ORDER BY brand_name, notes NULLS LAST) = 1)
