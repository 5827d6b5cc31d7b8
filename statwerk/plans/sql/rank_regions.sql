-- Independent descending ranks of districts by GDP (29), employees (9) and unemployed (18).
WITH d AS (SELECT region_code, year, indicator_id, value FROM current_facts
           WHERE is_total AND length(region_code) = 5 AND indicator_id IN (29, 9, 18)),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY indicator_id, year ORDER BY value DESC) AS INTEGER) AS rk FROM d)
SELECT region_code, year,
       max(value) FILTER (WHERE indicator_id = 29) AS gdp, max(rk) FILTER (WHERE indicator_id = 29) AS gdp_rank,
       max(value) FILTER (WHERE indicator_id = 9) AS employees, max(rk) FILTER (WHERE indicator_id = 9) AS employees_rank,
       max(value) FILTER (WHERE indicator_id = 18) AS unemployed, max(rk) FILTER (WHERE indicator_id = 18) AS unemployed_rank
FROM r GROUP BY region_code, year
