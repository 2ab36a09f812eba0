-- Subject type per message, first hit wins.
SELECT email_id,
  CASE WHEN contains(lower(coalesce(subject, '')), 'welcome') OR contains(lower(coalesce(subject, '')), 'thank you for signing up') THEN 'welcome'
       WHEN contains(lower(coalesce(subject, '')), 'newsletter') OR contains(lower(coalesce(sender_email, '')), 'unsubscribe') THEN 'newsletter'
       WHEN contains(lower(coalesce(subject, '')), 'confirm') OR contains(lower(coalesce(subject, '')), 'verify') THEN 'confirmation'
       WHEN regexp_matches(lower(coalesce(subject, '')), 'sale|offer|discount|deal|promo') THEN 'promotional'
       ELSE 'other' END AS subject_type
FROM emails
