-- The region catalogue with trimmed codes and names, false for missing area flags and the level.
WITH g AS (
  SELECT geo_id,
         regexp_replace(region_code, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS region_code,
         regexp_replace(region_name, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS region_name,
         parent_region_code, ruhr_area, lower_rhine_region, is_active
  FROM geography
)
SELECT geo_id, region_code, region_name,
       CASE WHEN region_code = 'DG' THEN 'nation' WHEN length(region_code) = 2 THEN 'state'
            WHEN length(region_code) = 3 THEN 'administrative_district' WHEN length(region_code) = 5 THEN 'district'
            WHEN length(region_code) = 8 THEN 'municipality' ELSE 'other' END AS level,
       parent_region_code, coalesce(ruhr_area, false) AS ruhr_area,
       coalesce(lower_rhine_region, false) AS lower_rhine_region, is_active
FROM g
