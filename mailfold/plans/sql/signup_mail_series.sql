-- For each tracked signup, the messages its brand sent to the address from the signup on, in order.
WITH watched AS (
  SELECT DISTINCT signup_id, lower(regexp_replace(signup_email, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS address, regexp_replace(lower(regexp_replace(d, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '^www\.', '') AS domain
  FROM (SELECT signup_id, signup_email,
    unnest(list_append(coalesce(expected_sender_domains, []), brand_domain)) AS d FROM signups)
), starts AS (
  SELECT signup_id, min(signup_date) AS started FROM signups GROUP BY signup_id
), mail AS (
  SELECT email_id, subject, date_received, lower(regexp_replace(mailbox_email, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS address, regexp_replace(lower(regexp_replace(sender_domain, '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '^www\.', '') AS domain
  FROM emails
  QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY processed_at DESC, mailbox_email DESC NULLS LAST,
    sender_domain DESC NULLS LAST, subject DESC NULLS LAST, date_received DESC NULLS LAST) = 1
), found AS (
  SELECT DISTINCT signup_id, email_id, subject, date_received, started
  FROM mail JOIN watched USING (address, domain) JOIN starts USING (signup_id) WHERE date_received >= started
), a AS (
  SELECT email_id, gpt_analysis AS g,
    coalesce(json_valid(gpt_analysis) AND NOT regexp_matches(gpt_analysis, ',\s*[\]}]'), false) AS ok
  FROM analyses WHERE screenshot_url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY analysis_timestamp DESC NULLS LAST, screenshot_url DESC,
    gpt_analysis DESC NULLS LAST) = 1
)
SELECT signup_id, row_number() OVER (PARTITION BY signup_id ORDER BY date_received, email_id) AS step, email_id, subject,
  date_received, CAST(floor((epoch_us(date_received) - epoch_us(started)) / 86400000000) AS BIGINT) AS days,
  CASE WHEN ok AND json_type(g, '$.flow_vs_campaign') = 'VARCHAR' THEN json_extract_string(g, '$.flow_vs_campaign') END AS flow_vs_campaign
FROM found LEFT JOIN a USING (email_id)
