-- Counts of current facts under several conditions per indicator.
SELECT indicator_id, count(*) AS rows,
       count(*) FILTER (WHERE is_total) AS total_rows,
       count(*) FILTER (WHERE NOT is_total) AS part_rows,
       count(*) FILTER (WHERE value < 0) AS negative_rows,
       count(DISTINCT region_code) FILTER (WHERE value < 0) AS negative_regions,
       count(*) FILTER (WHERE data_quality_flag IN ('P', 'E')) AS provisional_rows,
       count(*) FILTER (WHERE length(region_code) = 8) AS municipal_rows,
       count(DISTINCT region_code) FILTER (WHERE length(region_code) = 8) AS municipal_regions
FROM current_facts GROUP BY indicator_id
