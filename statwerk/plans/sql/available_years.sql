-- Distinct years with data per indicator, newest first.
SELECT indicator_id, year, rows,
       CAST(row_number() OVER (PARTITION BY indicator_id ORDER BY year DESC) AS INTEGER) AS recency
FROM (SELECT indicator_id, year, count(*) AS rows FROM current_facts GROUP BY indicator_id, year)
