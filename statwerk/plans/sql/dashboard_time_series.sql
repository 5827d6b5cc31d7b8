-- Employees by sector (17) totals for the urban districts and the state, 2010-2024.
WITH names AS (
  SELECT region_code, regexp_replace(region_name, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS region_name
  FROM geography
)
SELECT f.region_code, n.region_name, f.year, f.value
FROM current_facts f LEFT JOIN names n USING (region_code)
WHERE f.is_total AND f.indicator_id = 17 AND f.year BETWEEN 2010 AND 2024
  AND ((length(f.region_code) = 5 AND substr(f.region_code, 4, 1) = '1') OR f.region_code = '05')
