-- Expected years absent from each total series; the care indicators 72-75 are biennial.
WITH bounds AS (
  SELECT region_code, indicator_id, min(year) AS y0, max(year) AS y1,
         CASE WHEN indicator_id BETWEEN 72 AND 75 THEN 2 ELSE 1 END AS step
  FROM current_facts WHERE is_total GROUP BY region_code, indicator_id
), expected AS (
  SELECT region_code, indicator_id, CAST(unnest(range(y0, y1 + 1, step)) AS INTEGER) AS year FROM bounds
)
SELECT e.region_code, e.indicator_id, e.year
FROM expected e
LEFT JOIN (SELECT region_code, indicator_id, year FROM current_facts WHERE is_total) f
  USING (region_code, indicator_id, year)
WHERE f.year IS NULL
