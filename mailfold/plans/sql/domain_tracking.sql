-- Attempt history per lower-cased domain.
SELECT lower(domain) AS domain, min(signup_timestamp) AT TIME ZONE 'UTC' AS first_attempt,
  max(signup_timestamp) AT TIME ZONE 'UTC' AS last_attempt, count(*) AS attempts,
  count(*) FILTER (WHERE success) AS successes, count(*) FILTER (WHERE NOT success) AS failures,
  max(signup_timestamp) FILTER (WHERE success) AT TIME ZONE 'UTC' AS last_success,
  max(signup_timestamp) FILTER (WHERE NOT success) AT TIME ZONE 'UTC' AS last_failure
FROM attempts GROUP BY 1
