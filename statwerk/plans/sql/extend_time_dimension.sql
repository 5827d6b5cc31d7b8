-- The time dimension plus a year-end row for every fact year it lacks.
SELECT time_id, year, quarter, month, reference_date, reference_type FROM time_periods
UNION ALL
SELECT NULL AS time_id, year, NULL AS quarter, NULL AS month, make_date(year, 12, 31) AS reference_date,
       'year_end' AS reference_type
FROM (SELECT DISTINCT year FROM current_facts)
WHERE year NOT IN (SELECT year FROM time_periods WHERE reference_type = 'year_end' AND year IS NOT NULL)
