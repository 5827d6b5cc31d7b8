-- Hospitals (84) and beds (85) per operator type against the total row.
WITH f AS (
  SELECT region_code, year, indicator_id, category, value FROM current_facts
  WHERE indicator_id IN (84, 85)
    AND (is_total OR category IN ('operator:public', 'operator:private', 'operator:nonprofit'))
), h AS (SELECT * FROM f WHERE indicator_id = 84), b AS (SELECT * FROM f WHERE indicator_id = 85),
ht AS (SELECT region_code, year, value AS th FROM current_facts WHERE indicator_id = 84 AND is_total),
bt AS (SELECT region_code, year, value AS tb FROM current_facts WHERE indicator_id = 85 AND is_total)
SELECT h.region_code, h.year, h.category, h.value AS hospitals, b.value AS beds,
       CASE WHEN th = 0 THEN NULL ELSE 100.0 * CAST(h.value AS DOUBLE) / CAST(th AS DOUBLE) END AS pct_hospitals,
       CASE WHEN tb = 0 THEN NULL ELSE 100.0 * CAST(b.value AS DOUBLE) / CAST(tb AS DOUBLE) END AS pct_beds,
       CASE WHEN h.value = 0 THEN NULL ELSE CAST(b.value AS DOUBLE) / CAST(h.value AS DOUBLE) END AS beds_per_hospital
FROM h JOIN b USING (region_code, year, category)
JOIN ht USING (region_code, year) JOIN bt USING (region_code, year)
