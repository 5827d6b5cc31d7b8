-- Fact count and year range for every indicator in the catalogue.
SELECT i.indicator_id, i.indicator_code, i.indicator_name, i.is_active,
       count(f.indicator_id) AS facts, count(DISTINCT f.region_code) AS regions,
       min(f.year) AS first_year, max(f.year) AS last_year
FROM indicators i LEFT JOIN current_facts f ON f.indicator_id = i.indicator_id
GROUP BY i.indicator_id, i.indicator_code, i.indicator_name, i.is_active
