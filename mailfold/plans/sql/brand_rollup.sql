-- Per sender domain: brand, volume, receiving mailboxes with counts, and up to three example subjects.
WITH base AS (
  SELECT * FROM emails WHERE sender_domain IS NOT NULL
), per_box AS (
  SELECT sender_domain, mailbox_email, count(*) AS c FROM base WHERE mailbox_email IS NOT NULL
  GROUP BY sender_domain, mailbox_email
), boxes AS (
  SELECT sender_domain, list(mailbox_email ORDER BY mailbox_email) AS mailboxes,
    string_agg(mailbox_email || ':' || c, '; ' ORDER BY mailbox_email) AS mailbox_counts
  FROM per_box GROUP BY sender_domain
), cut AS (
  SELECT sender_domain, substr(subject, 1, 60) AS ex, date_received, email_id FROM base
  WHERE subject IS NOT NULL AND subject <> ''
), firsts AS (
  SELECT sender_domain, ex,
    row_number() OVER (PARTITION BY sender_domain ORDER BY min(date_received) ASC NULLS LAST, min_by(email_id, struct_pack(a := date_received IS NULL, b := date_received, c := email_id))) AS n
  FROM cut GROUP BY sender_domain, ex
), examples AS (
  SELECT sender_domain, list(ex ORDER BY n) AS examples FROM firsts WHERE n <= 3 GROUP BY sender_domain
), totals AS (
  SELECT sender_domain, count(*) AS total FROM base GROUP BY sender_domain
), names AS (
  SELECT sender_domain,
    regexp_replace(split_part(replace(sender_domain, 'www.', ''), '.', 1), '^(mail|email|newsletter|noreply|no-reply)', '') AS b
  FROM totals
), brand AS (
  SELECT sender_domain, CASE WHEN b = '' THEN NULL ELSE trim(b, '-') END AS b FROM names
)
SELECT t.sender_domain,
  CASE WHEN br.b IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(br.b) + 1), lambda i:
    CASE WHEN i = 1 OR NOT regexp_matches(substr(br.b, i - 1, 1), '^\p{L}$') THEN upper(substr(br.b, i, 1))
         ELSE lower(substr(br.b, i, 1)) END), '') END AS brand_name,
  t.total, coalesce(bx.mailboxes, []) AS mailboxes, CAST(coalesce(len(bx.mailboxes), 0) AS BIGINT) AS mailbox_count,
  bx.mailbox_counts, coalesce(e.examples, []) AS examples
FROM totals t JOIN brand br USING (sender_domain)
LEFT JOIN boxes bx USING (sender_domain) LEFT JOIN examples e USING (sender_domain)
