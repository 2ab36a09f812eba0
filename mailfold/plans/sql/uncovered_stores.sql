-- Catalogue stores with no mail (other than confirmations) and no signup attempt.
SELECT DISTINCT name AS store_id FROM store_docs
WHERE name IS NOT NULL AND name <> ''
  AND NOT contains(name, 'test') AND NOT contains(name, 'example') AND NOT contains(name, 'localhost')
EXCEPT
SELECT sender_domain FROM emails WHERE subject IS NOT NULL AND NOT contains(subject, 'Confirm')
EXCEPT
SELECT regexp_replace(domain, 'https?://', '', 'g') FROM attempts
