-- Total rows of each indicator's newest year.
SELECT indicator_id, region_code, year, value
FROM (SELECT *, max(year) OVER (PARTITION BY indicator_id) AS latest FROM current_facts WHERE is_total)
WHERE year = latest
