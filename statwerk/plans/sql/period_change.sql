-- Change of each fact against the previous row of its series.
SELECT region_code, year, indicator_id, gender, nationality, age_group, migration_background, category, value,
       lag(year) OVER w AS prev_year, lag(value) OVER w AS prev_value,
       value - lag(value) OVER w AS change,
       CASE WHEN lag(value) OVER w = 0 THEN NULL
            ELSE 100.0 * CAST(value - lag(value) OVER w AS DOUBLE) / CAST(lag(value) OVER w AS DOUBLE) END AS change_pct
FROM current_facts
WINDOW w AS (PARTITION BY region_code, indicator_id, gender, nationality, age_group, migration_background, category ORDER BY year)
