-- First non-marketing reason per message: codes, replies, forwards, warm-up traffic, code runs, robots.
WITH m AS (
  SELECT email_id, coalesce(subject, '') AS subject, lower(coalesce(subject, '')) AS ls,
    lower(coalesce(sender_email, '')) AS sender
  FROM emails
)
SELECT email_id,
  CASE WHEN regexp_matches(subject, '\|\s+[A-Z0-9]{3,}\s+[A-Z0-9]{3,}') THEN 'pipe_codes'
       WHEN starts_with(ls, 're:') THEN 'reply'
       WHEN starts_with(ls, 'fwd:') OR starts_with(ls, 'fw:') THEN 'forward'
       WHEN regexp_matches(sender, 'warmup|warm-up|emailwarmup|mailwarm|warmy|lemwarm|instantly\.ai') THEN 'warmup_sender'
       WHEN regexp_matches(ls, 'test email|warmup|warm up|connectivity test|delivery test|inbox test') THEN 'warmup_subject'
       WHEN len(regexp_extract_all(subject, '[A-Z0-9]{5,}')) > 2 THEN 'code_run'
       WHEN contains(sender, 'reply') AND regexp_matches(sender, 'auto|automated|system|daemon|mailer|postmaster|admin|root') THEN 'robot'
  END AS exclusion_reason
FROM m
