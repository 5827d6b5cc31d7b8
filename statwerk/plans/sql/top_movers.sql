-- The twenty regions with the largest absolute change in employees 2015-2023, from 1,000.
WITH w AS (
  SELECT a.region_code, a.value AS value_2015, b.value AS value_2023, b.value - a.value AS change,
         100.0 * CAST(b.value - a.value AS DOUBLE) / CAST(a.value AS DOUBLE) AS change_pct
  FROM current_facts a JOIN current_facts b
    ON b.region_code = a.region_code AND b.indicator_id = 9 AND b.is_total AND b.year = 2023
  WHERE a.indicator_id = 9 AND a.is_total AND a.year = 2015 AND a.value >= 1000
)
SELECT CAST(row_number() OVER (ORDER BY abs(change) DESC, region_code) AS INTEGER) AS position,
       region_code, value_2015, value_2023, change, change_pct
FROM w QUALIFY position <= 20
