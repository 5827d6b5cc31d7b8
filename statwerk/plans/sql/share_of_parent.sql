-- Each district's share of the sum over all districts of employees at place of work (9).
WITH d AS (SELECT region_code, year, value FROM current_facts
           WHERE is_total AND indicator_id = 9 AND length(region_code) = 5)
SELECT region_code, year, value, sum(value) OVER (PARTITION BY year) AS district_sum,
       CASE WHEN sum(value) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE 100.0 * CAST(value AS DOUBLE) / CAST(sum(value) OVER (PARTITION BY year) AS DOUBLE) END AS share_pct
FROM d
