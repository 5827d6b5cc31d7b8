-- Stacked per-indicator checks: legacy rows, current facts, repeated keys and null values.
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
),
dup AS (SELECT indicator_id, count(*) AS n FROM (
  SELECT geo_id, time_id, indicator_id, gender, nationality, age_group, migration_background, category
  FROM d GROUP BY ALL HAVING count(*) > 1) GROUP BY indicator_id),
leg AS (SELECT indicator_id, count(*) AS legacy_rows, count(*) FILTER (WHERE value IS NULL) AS null_values
        FROM facts_legacy GROUP BY indicator_id),
cur AS (SELECT indicator_id, count(*) AS n FROM current_facts GROUP BY indicator_id),
w AS (
  SELECT leg.indicator_id, legacy_rows, coalesce(cur.n, 0) AS current_rows, coalesce(dup.n, 0) AS repeated_keys,
         null_values
  FROM leg LEFT JOIN cur USING (indicator_id) LEFT JOIN dup USING (indicator_id)
)
SELECT indicator_id, 'legacy_rows' AS metric, legacy_rows AS value FROM w
UNION ALL SELECT indicator_id, 'current_rows', current_rows FROM w
UNION ALL SELECT indicator_id, 'repeated_keys', repeated_keys FROM w
UNION ALL SELECT indicator_id, 'null_values', null_values FROM w
