-- Rows breaking the warehouse's declared keys and ranges.
SELECT 'facts_legacy' AS table_name, fact_id AS row_id, 'orphan_geo' AS rule FROM facts_legacy
WHERE geo_id NOT IN (SELECT geo_id FROM geography WHERE geo_id IS NOT NULL) OR geo_id IS NULL
UNION ALL
SELECT 'facts_legacy', fact_id, 'orphan_time' FROM facts_legacy
WHERE time_id NOT IN (SELECT time_id FROM time_periods WHERE time_id IS NOT NULL) OR time_id IS NULL
UNION ALL
SELECT 'facts_legacy', fact_id, 'orphan_indicator' FROM facts_legacy
WHERE indicator_id NOT IN (SELECT indicator_id FROM indicators WHERE indicator_id IS NOT NULL) OR indicator_id IS NULL
UNION ALL
SELECT 'geography', geo_id, 'missing_parent' FROM geography
WHERE parent_region_code IS NOT NULL
  AND parent_region_code NOT IN (SELECT region_code FROM geography WHERE region_code IS NOT NULL)
UNION ALL
SELECT 'time_periods', time_id, 'bad_quarter' FROM time_periods WHERE quarter IS NOT NULL AND quarter NOT BETWEEN 1 AND 4
UNION ALL
SELECT 'time_periods', time_id, 'bad_month' FROM time_periods WHERE month IS NOT NULL AND month NOT BETWEEN 1 AND 12
UNION ALL
SELECT 'time_periods', time_id, 'missing_date' FROM time_periods WHERE reference_date IS NULL
