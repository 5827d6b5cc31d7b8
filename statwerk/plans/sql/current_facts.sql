-- Canonical facts from the legacy table: decoded breakdowns, region and year
-- attached, newest load per fact key. Other reference queries start from this
-- relation, so it is written as a CTE named current_facts.
WITH decoded AS (
  SELECT f.fact_id, g.region_code, CAST(t.year AS INTEGER) AS year, f.indicator_id,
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
        lambda x: regexp_full_match(x, '[a-z_]+:[A-Za-z0-9_]+') AND NOT suffix(x, ':total')))), '|'), ''), 'total') AS category,
    f.value, f.notes, coalesce(f.data_quality_flag, 'V') AS data_quality_flag,
    CAST(f.extracted_at AS TIMESTAMP) AS extracted_at, CAST(f.loaded_at AS TIMESTAMP) AS loaded_at
  FROM facts_legacy f
  JOIN geography g ON g.geo_id = f.geo_id
  JOIN time_periods t ON t.time_id = f.time_id
  WHERE f.value IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY region_code, year, indicator_id, gender, nationality, age_group, migration_background, category
      ORDER BY extracted_at DESC, loaded_at DESC, fact_id DESC) AS rn
  FROM decoded
), current_facts AS (
  SELECT region_code, year, indicator_id, gender, nationality, age_group, migration_background, category,
         value,
         (gender = 'total' AND nationality = 'total' AND age_group = 'total'
          AND migration_background = 'total' AND category = 'total') AS is_total,
         notes, data_quality_flag, extracted_at, loaded_at
  FROM ranked WHERE rn = 1
)
