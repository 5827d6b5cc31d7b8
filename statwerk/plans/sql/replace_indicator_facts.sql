-- uses: ingest_care_recipients
-- Current facts of the indicators the care ingest does not deliver, plus the care ingest's facts.
SELECT region_code, year, indicator_id, gender, nationality, age_group, migration_background, category, value, is_total
FROM current_facts WHERE indicator_id NOT IN (SELECT DISTINCT indicator_id FROM ingest_care_recipients)
UNION ALL
SELECT region_code, year, indicator_id, gender, nationality, age_group, migration_background, category, value, is_total
FROM ingest_care_recipients
