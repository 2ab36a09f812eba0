-- Failures per error message with their share of all failures.
WITH f AS (SELECT * FROM attempts WHERE NOT success), total AS (SELECT count(*) AS n FROM f)
SELECT error_message, count(*) AS failures, count(DISTINCT domain) AS domains,
  round(100.0 * count(*) / (SELECT n FROM total), 2) AS pct,
  array_to_string(list_slice(list_sort(list_distinct(list(industry) FILTER (WHERE industry IS NOT NULL))), 1, 5), ', ') AS industries,
  min(signup_timestamp) AT TIME ZONE 'UTC' AS first_failure, max(signup_timestamp) AT TIME ZONE 'UTC' AS last_failure
FROM f WHERE error_message IS NOT NULL GROUP BY error_message
