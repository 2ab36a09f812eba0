-- Screenshot storage key of every email: screenshots/domain/yyyyMMdd/12-hex-digit hash.png.
SELECT email_id,
  'screenshots/' || coalesce(regexp_replace(lower(sender_domain), '[^a-z0-9_-]', '', 'g'), 'unknown') || '/'
    || strftime(processed_at, '%Y%m%d') || '/'
    || substr(md5(coalesce(sender_email, '') || ':' || coalesce(subject, '') || ':' || coalesce(date_sent, '')), 1, 12)
    || '.png' AS asset_key
FROM emails
