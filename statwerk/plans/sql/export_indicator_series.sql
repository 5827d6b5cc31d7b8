-- Establishments (22) totals of every region, as written to the CSV export.
WITH names AS (
  SELECT region_code, arg_min(regexp_replace(region_name, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g'), geo_id) AS region_name
  FROM geography GROUP BY region_code
)
SELECT f.region_code, n.region_name, f.year, f.value, f.notes
FROM current_facts f LEFT JOIN names n USING (region_code)
WHERE f.is_total AND f.indicator_id = 22
