-- Mean of each total series over named inclusive year ranges.
WITH periods(period, y0, y1) AS (
  VALUES ('p1995_2004', 1995, 2004), ('p2005_2014', 2005, 2014), ('p2015_2024', 2015, 2024)
)
SELECT region_code, indicator_id, period, count(*) AS points, avg(CAST(value AS DOUBLE)) AS mean
FROM current_facts JOIN periods ON year BETWEEN y0 AND y1
WHERE is_total
GROUP BY region_code, indicator_id, period
