-- Summary statistics of every series.
SELECT region_code, indicator_id, gender, nationality, age_group, migration_background, category,
       count(*) AS points, min(value) AS min_value, max(value) AS max_value, avg(CAST(value AS DOUBLE)) AS mean,
       min(year) AS first_year, arg_min(value, year) AS first_value,
       max(year) AS last_year, arg_max(value, year) AS last_value,
       arg_max(value, year) - arg_min(value, year) AS change,
       CASE WHEN count(*) = 1 OR arg_min(value, year) = 0 THEN 0.0
            ELSE 100.0 * CAST(arg_max(value, year) - arg_min(value, year) AS DOUBLE) / CAST(arg_min(value, year) AS DOUBLE) END AS change_pct
FROM current_facts
GROUP BY region_code, indicator_id, gender, nationality, age_group, migration_background, category
