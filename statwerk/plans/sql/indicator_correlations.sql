-- uses: period_change
-- Correlation of the yearly changes of every two indicators, for each region level.
WITH changes AS (
  SELECT length(region_code) AS code_length, region_code, year, indicator_id, change_pct
  FROM period_change
  WHERE gender = 'total' AND nationality = 'total' AND age_group = 'total' AND migration_background = 'total'
    AND category = 'total' AND change_pct IS NOT NULL AND prev_year = year - 1)
SELECT CAST(a.code_length AS INT) AS code_length, a.indicator_id AS indicator_a, b.indicator_id AS indicator_b, count(*) AS observations,
       CASE WHEN min(a.change_pct) < max(a.change_pct) AND min(b.change_pct) < max(b.change_pct)
            THEN corr(a.change_pct, b.change_pct) END AS correlation
FROM changes a JOIN changes b ON a.region_code = b.region_code AND a.year = b.year AND a.indicator_id < b.indicator_id
GROUP BY ALL HAVING count(*) >= 3
