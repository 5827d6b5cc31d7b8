-- Growth of construction employees (20) against all employees (9), 2011 to 2024.
WITH t AS (SELECT region_code, indicator_id, year, value FROM current_facts
           WHERE is_total AND indicator_id IN (20, 9) AND year IN (2011, 2024)),
w AS (
  SELECT region_code,
         max(value) FILTER (WHERE indicator_id = 20 AND year = 2011) AS a_2011,
         max(value) FILTER (WHERE indicator_id = 20 AND year = 2024) AS a_2024,
         max(value) FILTER (WHERE indicator_id = 9 AND year = 2011) AS b_2011,
         max(value) FILTER (WHERE indicator_id = 9 AND year = 2024) AS b_2024
  FROM t GROUP BY region_code
), g AS (
  SELECT *,
         CASE WHEN a_2011 = 0 THEN NULL ELSE 100.0 * CAST(a_2024 - a_2011 AS DOUBLE) / CAST(a_2011 AS DOUBLE) END AS growth_a,
         CASE WHEN b_2011 = 0 THEN NULL ELSE 100.0 * CAST(b_2024 - b_2011 AS DOUBLE) / CAST(b_2011 AS DOUBLE) END AS growth_b
  FROM w WHERE a_2011 IS NOT NULL AND a_2024 IS NOT NULL AND b_2011 IS NOT NULL AND b_2024 IS NOT NULL
)
SELECT region_code, a_2011, a_2024, b_2011, b_2024, growth_a, growth_b, growth_a - growth_b AS differential_pp FROM g
