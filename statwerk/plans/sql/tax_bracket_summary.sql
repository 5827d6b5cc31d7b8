-- Taxpayers (59), income (60) and tax (61) per income bracket.
WITH f AS (SELECT region_code, year, category, indicator_id, value FROM current_facts
           WHERE indicator_id IN (59, 60, 61) AND category LIKE 'bracket:%')
SELECT p.region_code, p.year, p.category, p.value AS taxpayers, i.value AS income, t.value AS tax,
       CAST(i.value AS DOUBLE) / 1000.0 AS income_mill_eur,
       CASE WHEN p.value = 0 THEN NULL ELSE 1000.0 * CAST(i.value AS DOUBLE) / CAST(p.value AS DOUBLE) END AS mean_income_eur,
       CASE WHEN i.value = 0 THEN NULL ELSE 100.0 * CAST(t.value AS DOUBLE) / CAST(i.value AS DOUBLE) END AS effective_rate_pct
FROM (SELECT * FROM f WHERE indicator_id = 59) p
JOIN (SELECT * FROM f WHERE indicator_id = 60) i USING (region_code, year, category)
JOIN (SELECT * FROM f WHERE indicator_id = 61) t USING (region_code, year, category)
