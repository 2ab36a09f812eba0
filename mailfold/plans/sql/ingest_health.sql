-- Volume and throughput of the emails table.
SELECT count(*) AS rows, count(DISTINCT mailbox_email) AS mailboxes, count(DISTINCT sender_domain) AS domains,
  min(processed_at) AT TIME ZONE 'UTC' AS first_processed, max(processed_at) AT TIME ZONE 'UTC' AS last_processed,
  CASE WHEN epoch(max(processed_at)) > epoch(min(processed_at))
       THEN count(*) / ((epoch(max(processed_at)) - epoch(min(processed_at))) / 60.0) ELSE 0.0 END AS per_minute,
  CAST(NULL AS DOUBLE) AS pct_expected
FROM emails
