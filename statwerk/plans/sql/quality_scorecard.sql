-- Completeness, required-region coverage and history length of every indicator.
WITH req AS (SELECT DISTINCT geo_id FROM geography WHERE region_type = 'district' AND is_active),
n_req AS (SELECT count(*) AS n FROM req),
s AS (
  SELECT l.indicator_id, count(*) AS rows, count(l.value) AS non_null,
         count(DISTINCT l.geo_id) FILTER (WHERE l.geo_id IN (SELECT geo_id FROM req)) AS covered,
         count(DISTINCT t.year) AS years
  FROM facts_legacy l LEFT JOIN time_periods t ON t.time_id = l.time_id
  GROUP BY l.indicator_id
), c AS (
  SELECT indicator_id, rows, 100.0 * non_null / rows AS non_null_share,
         rows > 0 AS has_rows, 100.0 * non_null / rows >= 95 AS complete,
         covered >= (SELECT n FROM n_req) AS all_regions, years >= 10 AS long_history
  FROM s
)
SELECT indicator_id, rows, non_null_share,
       CASE WHEN non_null_share >= 95 THEN 'EXCELLENT' WHEN non_null_share >= 85 THEN 'GOOD'
            WHEN non_null_share >= 70 THEN 'FAIR' ELSE 'POOR' END AS grade,
       has_rows, complete, all_regions, long_history,
       CAST(NOT has_rows AS INTEGER) + CAST(NOT complete AS INTEGER) + CAST(NOT all_regions AS INTEGER)
         + CAST(NOT long_history AS INTEGER) AS failed_checks,
       CASE CAST(NOT has_rows AS INTEGER) + CAST(NOT complete AS INTEGER) + CAST(NOT all_regions AS INTEGER)
              + CAST(NOT long_history AS INTEGER) WHEN 0 THEN 'PASS' WHEN 1 THEN 'WARN' ELSE 'FAIL' END AS status
FROM c
