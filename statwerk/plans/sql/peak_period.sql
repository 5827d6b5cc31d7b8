-- Years of each total series' maximum and minimum, ties included.
WITH t AS (
  SELECT region_code, indicator_id, year, value,
         max(value) OVER (PARTITION BY region_code, indicator_id) AS hi,
         min(value) OVER (PARTITION BY region_code, indicator_id) AS lo
  FROM current_facts WHERE is_total
)
SELECT region_code, indicator_id, 'max' AS kind, year, value FROM t WHERE value = hi
UNION ALL
SELECT region_code, indicator_id, 'min' AS kind, year, value FROM t WHERE value = lo
