-- The fifty highest sequence numbers of every mailbox folder.
WITH k AS (SELECT DISTINCT mailbox_email, folder, seq FROM raw_messages),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY mailbox_email, folder ORDER BY seq DESC) AS INTEGER) AS recency FROM k)
SELECT * FROM r WHERE recency <= 50
