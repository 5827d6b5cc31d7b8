-- Groups whose reported total differs from the sum of its single-breakdown parts by more than one.
WITH f AS (
  SELECT * FROM current_facts
  WHERE indicator_id IN (12, 13, 15, 16, 17, 22, 23, 24, 25, 72, 73, 74, 75, 84, 85)
), parts AS (
  SELECT region_code, year, indicator_id, sum(value) AS parts_sum, count(*) AS parts_count
  FROM f
  WHERE gender = 'total' AND nationality = 'total' AND age_group = 'total' AND migration_background = 'total'
    AND category <> 'total' AND category NOT LIKE '%|%'
  GROUP BY ALL
)
SELECT t.region_code, t.year, t.indicator_id, t.value AS total, p.parts_sum, p.parts_count,
       t.value - p.parts_sum AS difference
FROM f t JOIN parts p USING (region_code, year, indicator_id)
WHERE t.is_total AND abs(t.value - p.parts_sum) > 1
