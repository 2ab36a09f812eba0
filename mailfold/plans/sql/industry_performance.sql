-- Success per industry with at least five attempts.
SELECT industry, count(*) AS attempts, count(*) FILTER (WHERE success) AS successes,
  round(100.0 * count(*) FILTER (WHERE success) / count(*), 2) AS success_pct,
  count(DISTINCT domain) AS domains, avg(processing_time_seconds) AS avg_seconds,
  min(signup_timestamp) AT TIME ZONE 'UTC' AS first_attempt, max(signup_timestamp) AT TIME ZONE 'UTC' AS last_attempt
FROM attempts WHERE industry IS NOT NULL AND industry <> ''
GROUP BY industry HAVING count(*) >= 5
