-- The twenty busiest sender domains.
SELECT sender_domain AS value, count(*) AS messages,
  CAST(row_number() OVER (ORDER BY count(*) DESC, sender_domain) AS INTEGER) AS rank
FROM emails WHERE sender_domain IS NOT NULL GROUP BY sender_domain
ORDER BY messages DESC, value LIMIT 20
