-- Values before (2008), at (2009) and after (2011) the downturn for total series.
WITH t AS (SELECT * FROM current_facts WHERE is_total)
SELECT b.region_code, b.indicator_id, b.value AS before_value, tr.value AS trough_value, a.value AS after_value,
       CASE WHEN b.value = 0 THEN NULL ELSE 100.0 * CAST(tr.value - b.value AS DOUBLE) / CAST(b.value AS DOUBLE) END AS fall_pct,
       CASE WHEN tr.value = 0 THEN NULL ELSE 100.0 * CAST(a.value - tr.value AS DOUBLE) / CAST(tr.value AS DOUBLE) END AS recovery_pct,
       a.value >= b.value AS recovered
FROM t b JOIN t tr ON tr.region_code = b.region_code AND tr.indicator_id = b.indicator_id AND tr.year = 2009
JOIN t a ON a.region_code = b.region_code AND a.indicator_id = b.indicator_id AND a.year = 2011
WHERE b.year = 2008
