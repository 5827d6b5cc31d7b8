-- Each sector's employee level and share of the reported total in 2010 and 2023.
WITH p AS (
  SELECT region_code, year, category, value FROM current_facts
  WHERE indicator_id = 17 AND category LIKE 'sector:%' AND year IN (2010, 2023)
), t AS (
  SELECT region_code, year, value AS total FROM current_facts
  WHERE indicator_id = 17 AND is_total AND year IN (2010, 2023)
), s AS (
  SELECT p.region_code, p.year, p.category, p.value,
         CASE WHEN t.total = 0 THEN NULL ELSE 100.0 * CAST(p.value AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
  FROM p JOIN t USING (region_code, year)
)
SELECT a.region_code, a.category, a.value AS value_2010, b.value AS value_2023,
       a.share AS share_2010, b.share AS share_2023, b.share - a.share AS share_change_pp,
       b.value - a.value AS value_change
FROM (SELECT * FROM s WHERE year = 2010) a
JOIN (SELECT * FROM s WHERE year = 2023) b USING (region_code, category)
