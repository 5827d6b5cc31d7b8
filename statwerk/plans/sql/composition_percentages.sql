-- Age structure: percent of population under 18, 18 to 64 and 65 plus.
WITH p AS (SELECT * FROM current_facts WHERE indicator_id = 1),
g AS (
  SELECT region_code, year,
         coalesce(sum(value) FILTER (WHERE age_group IN ('0-6', '6-15', '15-18')), 0) AS young,
         coalesce(sum(value) FILTER (WHERE age_group IN ('18-25', '25-30', '30-40', '40-50', '50-65')), 0) AS working,
         coalesce(sum(value) FILTER (WHERE age_group IN ('65-75', '75+')), 0) AS old
  FROM p GROUP BY region_code, year
)
SELECT t.region_code, t.year, t.value AS total,
       CASE WHEN t.value = 0 THEN NULL ELSE 100.0 * CAST(young AS DOUBLE) / CAST(t.value AS DOUBLE) END AS pct_under_18,
       CASE WHEN t.value = 0 THEN NULL ELSE 100.0 * CAST(working AS DOUBLE) / CAST(t.value AS DOUBLE) END AS pct_working_age,
       CASE WHEN t.value = 0 THEN NULL ELSE 100.0 * CAST(old AS DOUBLE) / CAST(t.value AS DOUBLE) END AS pct_over_65
FROM (SELECT * FROM p WHERE is_total) t JOIN g USING (region_code, year)
