-- Least-squares line of value on year for every total series with two or more years.
SELECT region_code, indicator_id, count(*) AS points,
       regr_slope(CAST(value AS DOUBLE), CAST(year AS DOUBLE)) AS slope,
       regr_intercept(CAST(value AS DOUBLE), CAST(year AS DOUBLE)) AS intercept,
       regr_intercept(CAST(value AS DOUBLE), CAST(year AS DOUBLE))
         + regr_slope(CAST(value AS DOUBLE), CAST(year AS DOUBLE)) * max(year) AS fitted_last
FROM current_facts WHERE is_total
GROUP BY region_code, indicator_id
HAVING count(DISTINCT year) >= 2
