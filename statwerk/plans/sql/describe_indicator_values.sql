-- Count, sum, extremes, mean and sample standard deviation of district totals.
SELECT indicator_id, year, count(*) AS n, sum(value) AS total, min(value) AS min_value, max(value) AS max_value,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean, stddev_samp(CAST(value AS DOUBLE)) AS stddev
FROM current_facts WHERE is_total AND length(region_code) = 5
GROUP BY indicator_id, year
