-- Coverage of every required region (all districts, DG and 05) for employees by sector (17).
WITH req AS (
  SELECT DISTINCT region_code FROM geography WHERE region_type = 'district'
  UNION SELECT 'DG' UNION SELECT '05'
), f AS (SELECT region_code, year FROM current_facts WHERE indicator_id = 17)
SELECT r.region_code, count(f.year) AS facts, min(f.year) AS first_year, max(f.year) AS last_year,
       CASE WHEN count(f.year) > 0 THEN 'OK' ELSE 'MISSING' END AS status
FROM req r LEFT JOIN f USING (region_code)
GROUP BY r.region_code
