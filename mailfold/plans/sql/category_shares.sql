-- Messages and percentage share per processing status.
SELECT processing_status AS value, count(*) AS messages,
  100.0 * count(*) / (SELECT count(*) FROM emails) AS pct
FROM emails GROUP BY processing_status
