-- Failures of the last seven days per domain and error.
SELECT domain, error_message, count(*) AS failures FROM attempts
WHERE NOT success AND signup_timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 7 DAY
GROUP BY domain, error_message
