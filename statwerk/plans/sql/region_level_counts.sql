-- Facts and distinct regions per indicator at each region level derived from code length.
SELECT indicator_id,
       CASE WHEN region_code = 'DG' THEN 'nation' WHEN length(region_code) = 2 THEN 'state'
            WHEN length(region_code) = 3 THEN 'administrative_district' WHEN length(region_code) = 5 THEN 'district'
            WHEN length(region_code) = 8 THEN 'municipality' ELSE 'other' END AS level,
       count(*) AS facts, count(DISTINCT region_code) AS regions
FROM current_facts GROUP BY ALL
