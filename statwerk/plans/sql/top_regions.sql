-- The ten districts with the highest GDP (29) in each year.
SELECT year, position, region_code, value FROM (
  SELECT year, region_code, value,
         CAST(row_number() OVER (PARTITION BY year ORDER BY value DESC, region_code) AS INTEGER) AS position
  FROM current_facts WHERE is_total AND indicator_id = 29 AND length(region_code) = 5)
WHERE position <= 10
