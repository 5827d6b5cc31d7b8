-- Each series' own newest fact.
SELECT region_code, indicator_id, gender, nationality, age_group, migration_background, category, year, value
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY region_code, indicator_id, gender, nationality, age_group, migration_background, category
      ORDER BY year DESC) AS rn
  FROM current_facts)
WHERE rn = 1
