-- Periods of growth, decline and no change in every total series.
WITH steps AS (
  SELECT region_code, indicator_id, value,
         lag(value) OVER (PARTITION BY region_code, indicator_id ORDER BY year) AS prev
  FROM current_facts WHERE is_total
)
SELECT region_code, indicator_id, count(*) AS points, count(prev) AS comparisons,
       count(*) FILTER (WHERE value > prev) AS growth,
       count(*) FILTER (WHERE value < prev) AS decline,
       count(*) FILTER (WHERE value = prev) AS unchanged
FROM steps GROUP BY region_code, indicator_id
