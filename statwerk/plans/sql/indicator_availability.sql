-- First and last year and number of years with data across the urban districts.
WITH u AS (SELECT indicator_id, year FROM current_facts
           WHERE length(region_code) = 5 AND substr(region_code, 4, 1) = '1')
SELECT i.indicator_id, i.indicator_code, min(u.year) AS first_year, max(u.year) AS last_year,
       count(DISTINCT u.year) AS year_count
FROM indicators i LEFT JOIN u USING (indicator_id)
WHERE i.is_active
GROUP BY i.indicator_id, i.indicator_code
