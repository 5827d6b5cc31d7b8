-- Region-year groups of the tax bracket indicators (59-61) with fewer than all 13 brackets;
-- only bracket:NN categories count, a total row is not a bracket.
SELECT region_code, year, indicator_id,
       count(DISTINCT category) FILTER (WHERE category LIKE 'bracket:%') AS brackets,
       13 - count(DISTINCT category) FILTER (WHERE category LIKE 'bracket:%') AS missing
FROM current_facts WHERE indicator_id IN (59, 60, 61)
GROUP BY region_code, year, indicator_id
HAVING count(DISTINCT category) FILTER (WHERE category LIKE 'bracket:%') < 13
