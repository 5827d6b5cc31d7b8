-- Business registrations and deregistrations against their 2015-2019 mean.
WITH t AS (SELECT * FROM current_facts WHERE is_total AND indicator_id IN (24, 25)),
base AS (
  SELECT region_code, indicator_id, avg(CAST(value AS DOUBLE)) AS base_mean
  FROM t WHERE year BETWEEN 2015 AND 2019 GROUP BY region_code, indicator_id
)
SELECT region_code, indicator_id, year, value, base_mean,
       CAST(value AS DOUBLE) - base_mean AS deviation,
       CASE WHEN base_mean = 0 THEN NULL ELSE 100.0 * (CAST(value AS DOUBLE) - base_mean) / base_mean END AS deviation_pct,
       CASE WHEN year <= 2019 THEN 'baseline' WHEN year <= 2021 THEN 'shock' ELSE 'recovery' END AS phase
FROM t JOIN base USING (region_code, indicator_id)
WHERE year >= 2015
