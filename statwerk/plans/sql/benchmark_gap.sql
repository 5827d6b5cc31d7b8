-- Each district's percent distance from the district mean and from the benchmark city 05112.
WITH d AS (SELECT * FROM current_facts WHERE is_total AND length(region_code) = 5),
s AS (
  SELECT indicator_id, year, avg(CAST(value AS DOUBLE)) AS peer_mean,
         max(CASE WHEN region_code = '05112' THEN CAST(value AS DOUBLE) END) AS benchmark
  FROM d GROUP BY indicator_id, year
)
SELECT region_code, indicator_id, year, value, peer_mean,
       CASE WHEN peer_mean = 0 THEN NULL ELSE 100.0 * (CAST(value AS DOUBLE) - peer_mean) / peer_mean END AS gap_to_mean_pct,
       CASE WHEN benchmark = 0 THEN NULL ELSE 100.0 * (CAST(value AS DOUBLE) - benchmark) / benchmark END AS gap_to_benchmark_pct,
       CASE WHEN benchmark = 0 THEN NULL ELSE 100.0 * CAST(value AS DOUBLE) / benchmark END AS share_of_benchmark_pct
FROM d JOIN s USING (indicator_id, year)
