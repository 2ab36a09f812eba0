-- How mail volume spreads over sender domains: counts, mean, upper median, max and volume buckets.
WITH totals AS (SELECT sender_domain, count(*) AS total FROM emails WHERE sender_domain IS NOT NULL GROUP BY 1),
s AS (SELECT list_sort(list(total)) AS v FROM totals)
SELECT count(*) AS brands, sum(total) AS emails, avg(total) AS avg,
  (SELECT v[len(v) // 2 + 1] FROM s) AS median, max(total) AS max,
  count(*) FILTER (WHERE total = 1) AS one, count(*) FILTER (WHERE total BETWEEN 2 AND 5) AS two_to_five,
  count(*) FILTER (WHERE total BETWEEN 6 AND 10) AS six_to_ten, count(*) FILTER (WHERE total > 10) AS over_ten,
  count(*) FILTER (WHERE total >= 5) AS at_least_5, count(*) FILTER (WHERE total >= 10) AS at_least_10
FROM totals
