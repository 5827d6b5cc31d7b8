-- Change of every series between 2015 and 2023.
SELECT region_code, indicator_id, gender, nationality, age_group, migration_background, category,
       s.value AS start_value, e.value AS end_value, e.value - s.value AS change,
       CASE WHEN s.value = 0 THEN NULL ELSE 100.0 * CAST(e.value - s.value AS DOUBLE) / CAST(s.value AS DOUBLE) END AS change_pct
FROM (SELECT * FROM current_facts WHERE year = 2015) s
JOIN (SELECT * FROM current_facts WHERE year = 2023) e
  USING (region_code, indicator_id, gender, nationality, age_group, migration_background, category)
