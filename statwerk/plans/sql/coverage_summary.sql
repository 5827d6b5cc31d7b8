-- Rows, distinct regions, years and categories and the year range of every indicator.
SELECT indicator_id, count(*) AS rows, count(DISTINCT region_code) AS regions, count(DISTINCT year) AS years,
       count(DISTINCT category) AS categories, min(year) AS first_year, max(year) AS last_year,
       max(year) - min(year) + 1 AS expected_years, max(year) - min(year) + 1 - count(DISTINCT year) AS missing_years,
       CAST(count(*) AS DOUBLE) / count(DISTINCT region_code) AS rows_per_region
FROM current_facts GROUP BY indicator_id
