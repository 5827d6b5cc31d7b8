-- District totals of additive indicators summed to administrative districts and the state.
WITH d AS (
  SELECT f.indicator_id, f.year, f.region_code, f.value FROM current_facts f
  JOIN indicators i ON i.indicator_id = f.indicator_id
  WHERE f.is_total AND length(f.region_code) = 5 AND i.aggregation_method = 'sum'
)
SELECT indicator_id, year, substr(region_code, 1, 3) AS parent_code, 'administrative_district' AS level,
       sum(value) AS rolled_value, count(*) AS districts
FROM d GROUP BY indicator_id, year, substr(region_code, 1, 3)
UNION ALL
SELECT indicator_id, year, substr(region_code, 1, 2) AS parent_code, 'state' AS level,
       sum(value) AS rolled_value, count(*) AS districts
FROM d GROUP BY indicator_id, year, substr(region_code, 1, 2)
