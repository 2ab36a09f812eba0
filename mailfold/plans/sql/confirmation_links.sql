-- The link to click for each recent confirmation message: a confirm-like content link, else the first.
WITH e AS (
  SELECT email_id, sender_domain, subject, processed_at, text_content, html_content, row_number() OVER () AS rid FROM emails
), raw AS (
  SELECT rid, email_id, sender_domain,
    list_concat(
      list_transform(regexp_extract_all(coalesce(html_content, ''), '(?i)href=("[^"]*"|''[^'']*'')', 1), lambda r: substr(r, 2, length(r) - 2)),
      regexp_extract_all(coalesce(text_content, ''), 'https?://[^\s<>"]+')) AS cands
  FROM e
), cleaned AS (
  SELECT rid, email_id, sender_domain,
    list_filter(list_transform(
      list_filter(cands, lambda u: NOT regexp_matches(lower(u), 'unsubscribe|mailto:|tel:|#|javascript:|preferences|remove|opt-out|privacy-policy|terms|facebook\.com|twitter\.com|instagram\.com|linkedin\.com|youtube\.com')),
      lambda u: regexp_replace(u, '[.,)]+$', '')), lambda u: starts_with(u, 'http') AND length(u) > 10) AS l
  FROM raw
), distinct_links AS (
  SELECT rid, email_id, sender_domain,
    list_transform(list_filter(range(1, len(l) + 1), lambda i: list_position(l, l[i]) = i), lambda i: l[i]) AS links
  FROM cleaned
), ordered AS (
  SELECT rid, email_id,
    list_concat(list_filter(links, lambda u: sender_domain IS NOT NULL AND contains(u, sender_domain)),
                list_filter(links, lambda u: sender_domain IS NULL OR NOT contains(u, sender_domain))) AS links
  FROM distinct_links
),
msgs AS (
  SELECT rid FROM e
  WHERE processed_at >= TIMESTAMP '2024-06-01 00:00:00'
    AND (lower(subject) LIKE '%confirm%subscription%' OR lower(subject) LIKE '%verify%email%'
      OR lower(subject) LIKE '%activate%account%' OR lower(subject) LIKE '%complete%signup%'
      OR lower(subject) LIKE '%welcome%confirm%'
      OR lower(text_content) LIKE '%confirm%subscription%' OR lower(text_content) LIKE '%click%confirm%'
      OR lower(html_content) LIKE '%confirm%subscription%')
)
SELECT e.email_id, e.sender_domain,
  coalesce(list_filter(o.links, lambda u: regexp_matches(lower(u), 'confirm|verify|activate|complete'))[1], o.links[1]) AS link
FROM msgs m JOIN e USING (rid) JOIN ordered o USING (rid)
