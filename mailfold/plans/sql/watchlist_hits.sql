-- Messages whose sender contains each of the 20 busiest sender domains, zeros included.
WITH watch AS (
  SELECT sender_domain AS domain FROM emails WHERE sender_domain IS NOT NULL
  GROUP BY sender_domain ORDER BY count(*) DESC, sender_domain LIMIT 20
)
SELECT w.domain, count(e.sender_email) AS hits
FROM watch w LEFT JOIN emails e ON contains(lower(e.sender_email), w.domain)
GROUP BY w.domain
