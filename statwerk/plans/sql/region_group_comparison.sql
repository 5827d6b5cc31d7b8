-- District GDP (29) for overlapping named region groups.
WITH members AS (
  SELECT 'ruhr' AS group_name, region_code FROM geography WHERE region_type = 'district' AND coalesce(ruhr_area, false)
  UNION
  SELECT 'lower_rhine', region_code FROM geography WHERE region_type = 'district' AND coalesce(lower_rhine_region, false)
  UNION
  SELECT 'all_districts', region_code FROM geography WHERE region_type = 'district'
)
SELECT group_name, year, count(*) AS members, sum(value) AS total, CAST(sum(value) AS DOUBLE) / count(*) AS mean
FROM members JOIN (SELECT region_code, year, value FROM current_facts WHERE is_total AND indicator_id = 29) f
  USING (region_code)
GROUP BY group_name, year
