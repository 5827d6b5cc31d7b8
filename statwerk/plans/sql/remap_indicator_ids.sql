-- Current facts with indicator 18 renumbered to 104 and 20 to 105.
SELECT region_code, year,
       CASE indicator_id WHEN 18 THEN 104 WHEN 20 THEN 105 ELSE indicator_id END AS indicator_id,
       gender, nationality, age_group, migration_background, category, value
FROM current_facts
