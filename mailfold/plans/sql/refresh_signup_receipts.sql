-- Signup counters after counting the mail of each signup's brand or domain (pairs matching both ways once).
WITH annotated AS (
  SELECT sender_email, subject, min(brand_name) AS b FROM legacy_analyses
  WHERE brand_name IS NOT NULL AND brand_name <> '' GROUP BY sender_email, subject
), mail AS (
  SELECT e.sender_domain, e.processed_at, a.b,
    translate(CASE WHEN contains(d, '.') THEN string_split(d, '.')[-2] ELSE d END, '-_', '  ') AS dl,
    row_number() OVER () AS eid
  FROM (SELECT *, regexp_replace(regexp_replace(lower(sender_domain), '^(www|mail|email|newsletter)\.', ''),
                                 '\.(com|org|net|io|co\.uk|gov)$', '') AS d FROM emails) e
  LEFT JOIN annotated a ON a.sender_email = e.sender_email AND a.subject = e.subject
), branded AS (
  SELECT eid, sender_domain, processed_at,
    coalesce(b, CASE WHEN length(dl) > 2 THEN array_to_string(list_transform(range(1, length(dl) + 1), lambda i:
      CASE WHEN i = 1 OR NOT regexp_matches(substr(dl, i - 1, 1), '^\p{L}$') THEN upper(substr(dl, i, 1))
           ELSE lower(substr(dl, i, 1)) END), '') END) AS brand
  FROM mail
), sig AS (
  SELECT *, row_number() OVER () AS sid FROM signups
), pairs AS (
  SELECT DISTINCT s.sid, m.eid, m.processed_at FROM sig s JOIN branded m
    ON lower(s.brand_name) = lower(m.brand) OR s.brand_domain = m.sender_domain
  WHERE s.signup_status IS NOT NULL AND s.signup_status <> 'inactive'
), agg AS (
  SELECT sid, count(*) AS n, min(processed_at) AS f, max(processed_at) AS l FROM pairs GROUP BY sid
)
SELECT s.signup_id, s.brand_domain,
  CASE WHEN a.n IS NULL THEN s.total_emails_received ELSE coalesce(s.total_emails_received, 0) + a.n END AS total_emails_received,
  CASE WHEN a.n IS NULL THEN s.first_email_received ELSE coalesce(s.first_email_received, a.f) END AS first_email_received,
  CASE WHEN a.n IS NULL THEN s.last_email_received ELSE a.l END AS last_email_received,
  CASE WHEN a.n IS NULL THEN s.signup_status ELSE 'receiving' END AS signup_status
FROM sig s LEFT JOIN agg a USING (sid)
