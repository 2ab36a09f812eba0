-- Attempts per UTC day.
SELECT CAST(signup_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS attempts,
  count(*) FILTER (WHERE success) AS successes, count(*) FILTER (WHERE NOT success) AS failures,
  round(100.0 * count(*) FILTER (WHERE success) / count(*), 2) AS success_pct,
  count(DISTINCT domain) AS domains, count(DISTINCT email_used) AS addresses,
  avg(processing_time_seconds) AS avg_seconds
FROM attempts GROUP BY 1
