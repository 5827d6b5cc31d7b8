-- Care recipients (72-75) of 05112 in the statistical office's order of care levels.
WITH f AS (
  SELECT indicator_id, year, category, value,
         CASE category WHEN 'total' THEN 0 WHEN 'care_level:1' THEN 1 WHEN 'care_level:2' THEN 2
              WHEN 'care_level:3' THEN 3 WHEN 'care_level:4' THEN 4 WHEN 'care_level:5' THEN 5 ELSE 6 END AS k
  FROM current_facts WHERE region_code = '05112' AND indicator_id BETWEEN 72 AND 75
)
SELECT indicator_id, year, category,
       CAST(row_number() OVER (PARTITION BY indicator_id, year ORDER BY k, category COLLATE "binary") AS INTEGER) AS position,
       value
FROM f
