-- Male minus female values for physicians (83) and employment status (87).
WITH f AS (SELECT * FROM current_facts WHERE indicator_id IN (83, 87))
SELECT m.region_code, m.year, m.indicator_id, m.nationality, m.category,
       m.value AS male, w.value AS female, m.value - w.value AS gap,
       CASE WHEN w.value = 0 THEN NULL ELSE 100.0 * CAST(m.value - w.value AS DOUBLE) / CAST(w.value AS DOUBLE) END AS gap_pct,
       CASE WHEN w.value = 0 THEN NULL ELSE CAST(m.value AS DOUBLE) / CAST(w.value AS DOUBLE) END AS ratio
FROM (SELECT * FROM f WHERE gender = 'male') m
JOIN (SELECT * FROM f WHERE gender = 'female') w
  USING (region_code, year, indicator_id, nationality, age_group, migration_background, category)
