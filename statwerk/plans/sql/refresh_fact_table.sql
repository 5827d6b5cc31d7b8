-- uses: ingest_establishments_by_size, ingest_care_recipients, ingest_gdp_value_added, ingest_commuter_flows
-- Upsert of the four ingests into the current facts: incoming keys take the new value, others are kept.
WITH incoming AS (
  SELECT region_code, year, indicator_id, gender, nationality, age_group, migration_background, category, value, is_total
  FROM ingest_establishments_by_size
  UNION ALL
  SELECT region_code, year, indicator_id, gender, nationality, age_group, migration_background, category, value, is_total
  FROM ingest_care_recipients
  UNION ALL
  SELECT region_code, year, indicator_id, 'total', 'total', 'total', 'total', category, value, is_total
  FROM ingest_gdp_value_added
  UNION ALL
  SELECT region_code, year, indicator_id, gender, nationality, 'total', 'total', category, value, is_total
  FROM ingest_commuter_flows
)
SELECT region_code, year, indicator_id, gender, nationality, age_group, migration_background, category,
       value, is_total, 'V' AS data_quality_flag
FROM incoming
UNION ALL
SELECT c.region_code, c.year, c.indicator_id, c.gender, c.nationality, c.age_group, c.migration_background, c.category,
       c.value, c.is_total, c.data_quality_flag
FROM current_facts c ANTI JOIN incoming i
  USING (region_code, year, indicator_id, gender, nationality, age_group, migration_background, category)
