-- Stored screenshots against the annotations that refer to them.
WITH refs AS (
  SELECT screenshot_path AS name, count(*) AS n
  FROM (SELECT screenshot_path FROM analyses UNION ALL SELECT screenshot_path FROM legacy_analyses)
  WHERE screenshot_path <> '' GROUP BY 1
)
SELECT coalesce(a.name, r.name) AS name,
  CASE WHEN a.name IS NULL THEN 'missing' WHEN r.name IS NULL THEN 'orphan' ELSE 'used' END AS state,
  a.size, a.created, coalesce(r.n, 0) AS annotations
FROM assets a FULL JOIN refs r ON r.name = a.name
