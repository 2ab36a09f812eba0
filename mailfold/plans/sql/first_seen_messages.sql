-- The first copy of each message seen in several mailboxes.
SELECT sender_email, subject, date_sent,
  arg_min(email_id, (processed_at, mailbox_email, email_id)) AS email_id,
  arg_min(mailbox_email, (processed_at, mailbox_email, email_id)) AS mailbox_email,
  min(processed_at) AT TIME ZONE 'UTC' AS processed_at, count(*) AS copies
FROM emails GROUP BY sender_email, subject, date_sent
