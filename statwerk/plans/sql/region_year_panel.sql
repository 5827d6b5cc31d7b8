-- Dense district-by-year panel of business registrations (24) and deregistrations (25).
WITH r AS (SELECT DISTINCT region_code FROM geography WHERE region_type = 'district' AND is_active),
y AS (SELECT CAST(unnest(range(2015, 2024)) AS INTEGER) AS year),
f AS (SELECT region_code, year,
             max(value) FILTER (WHERE indicator_id = 24) AS registrations,
             max(value) FILTER (WHERE indicator_id = 25) AS deregistrations
      FROM current_facts WHERE is_total AND indicator_id IN (24, 25) GROUP BY region_code, year)
SELECT r.region_code, y.year, f.registrations, f.deregistrations, f.registrations - f.deregistrations AS net
FROM r CROSS JOIN y LEFT JOIN f ON f.region_code = r.region_code AND f.year = y.year
