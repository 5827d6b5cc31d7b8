-- Indicator codes seen in the load log but missing from the catalogue.
SELECT indicator_code, min(CAST(extraction_timestamp AS TIMESTAMP)) AS first_seen,
       max(CAST(extraction_timestamp AS TIMESTAMP)) AS last_seen, count(*) AS loads,
       list_sort(list(DISTINCT source_system)) AS sources
FROM load_log
WHERE indicator_code NOT IN (SELECT indicator_code FROM indicators WHERE indicator_code IS NOT NULL)
GROUP BY indicator_code
