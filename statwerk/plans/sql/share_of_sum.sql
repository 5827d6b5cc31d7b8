-- Each sector's share of the sum of the sector parts present.
WITH p AS (SELECT region_code, year, category, value FROM current_facts
           WHERE indicator_id = 17 AND split_part(category, ':', 1) = 'sector')
SELECT region_code, year, category, value, sum(value) OVER w AS parts_sum,
       CASE WHEN sum(value) OVER w = 0 THEN NULL
            ELSE 100.0 * CAST(value AS DOUBLE) / CAST(sum(value) OVER w AS DOUBLE) END AS share_pct
FROM p WINDOW w AS (PARTITION BY region_code, year)
