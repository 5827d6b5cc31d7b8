-- The non-total categories of employees by sector (17) for 05112, 2010-2024.
SELECT category, year, value FROM current_facts
WHERE region_code = '05112' AND indicator_id = 17 AND year BETWEEN 2010 AND 2024 AND NOT is_total
