-- Links found in each message's bodies, labelled opt-out, confirmation, engagement or none.
WITH m AS (
  SELECT email_id, lower(coalesce(subject, '')) AS ls,
    string_split_regex(coalesce(text_content, '') || ' ' || coalesce(html_content, ''), '[\s<>"'']+') AS tokens
  FROM emails
  WHERE NOT regexp_matches(coalesce(subject, ''), '[A-Z0-9]{7,8}$') AND NOT regexp_matches(coalesce(subject, ''), '[0-9][A-Z]{3}[0-9]{3}')
), hits AS (
  SELECT email_id, ls,
    list_transform(
      list_filter(list_transform(tokens, lambda t: regexp_replace(t, '[.,;:!?)]+$', '')),
                  lambda t: regexp_matches(t, '^(?i)(https?://.|www\..)')),
      lambda t: CASE WHEN regexp_matches(t, '^(?i)www\.') THEN 'https://' || t ELSE t END) AS l
  FROM m
), links AS (
  SELECT email_id, ls, list_transform(list_filter(range(1, len(l) + 1), lambda i: list_position(l, l[i]) = i), lambda i: l[i]) AS urls
  FROM hits
), flat AS (SELECT email_id, ls, unnest(urls) AS url FROM links)
SELECT email_id, url,
  CASE WHEN contains(lower(url), 'unsubscribe') THEN 'opt_out'
       WHEN regexp_matches(lower(url), 'confirm|verify|activate|subscribe|opt-in|optin|double-opt|validation|welcome|complete')
         OR regexp_matches(ls, 'confirm your subscription|verify your email|activate your account|complete your subscription|please confirm|click to confirm') THEN 'confirmation'
       WHEN regexp_matches(lower(url), 'view|read|shop|browse|discover|explore|learn|get|find|see|check|click') THEN 'engagement'
       ELSE 'none' END AS intent
FROM flat
