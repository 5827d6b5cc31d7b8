-- The legacy fact table without repeated loads: per decoded key the earliest load, columns unchanged.
WITH d AS (
  SELECT f.fact_id, f.geo_id, f.time_id, f.indicator_id, f.value, f.loaded_at,
    CASE WHEN f.gender IS NULL OR lower(trim(f.gender)) IN ('', 'total', 'insgesamt') THEN 'total'
         WHEN lower(trim(f.gender)) IN ('male', 'männlich') THEN 'male'
         WHEN lower(trim(f.gender)) IN ('female', 'weiblich') THEN 'female'
         ELSE lower(trim(f.gender)) END AS gender,
    CASE WHEN f.nationality IS NULL OR lower(trim(f.nationality)) IN ('', 'total', 'insgesamt') THEN 'total'
         WHEN lower(trim(f.nationality)) IN ('german', 'deutsch') THEN 'german'
         WHEN lower(trim(f.nationality)) IN ('foreign', 'foreigner', 'ausländer') THEN 'foreign'
         ELSE lower(trim(f.nationality)) END AS nationality,
    CASE WHEN f.age_group IS NULL OR lower(trim(f.age_group)) IN ('', 'total', 'insgesamt') THEN 'total'
         ELSE lower(trim(f.age_group)) END AS age_group,
    CASE WHEN f.migration_background IS NULL OR lower(trim(f.migration_background)) IN ('', 'total', 'insgesamt') THEN 'total'
         ELSE lower(trim(f.migration_background)) END AS migration_background,
    coalesce(nullif(array_to_string(list_sort(list_distinct(list_filter(
        list_transform(string_split_regex(f.notes, '[|;]'), lambda x: trim(x)),
        lambda x: regexp_full_match(x, '[a-z_]+:[A-Za-z0-9_]+') AND NOT suffix(x, ':total')))), '|'), ''), 'total') AS category
  FROM facts_legacy f
), k AS (
  SELECT fact_id, row_number() OVER (
      PARTITION BY geo_id, time_id, indicator_id, gender, nationality, age_group, migration_background, category
      ORDER BY loaded_at, fact_id) AS rn
  FROM d
)
SELECT l.fact_id, l.geo_id, l.time_id, l.indicator_id, l.value, l.gender, l.nationality, l.age_group,
       l.migration_background, l.notes, l.data_quality_flag, CAST(l.extracted_at AS TIMESTAMP) AS extracted_at,
       CAST(l.loaded_at AS TIMESTAMP) AS loaded_at
FROM facts_legacy l JOIN k USING (fact_id) WHERE k.rn = 1
