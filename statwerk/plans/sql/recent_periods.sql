-- Total rows of the last three distinct years of each indicator.
WITH y AS (
  SELECT indicator_id, year, dense_rank() OVER (PARTITION BY indicator_id ORDER BY year DESC) AS k
  FROM (SELECT DISTINCT indicator_id, year FROM current_facts WHERE is_total)
)
SELECT f.indicator_id, f.region_code, f.year, f.value
FROM current_facts f JOIN y USING (indicator_id, year)
WHERE f.is_total AND y.k <= 3
