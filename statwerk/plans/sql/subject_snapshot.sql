-- Snapshot of the active labour indicators for every urban district in 2023.
WITH ind AS (SELECT indicator_id, indicator_name FROM indicators WHERE indicator_category = 'labour' AND is_active),
f AS (
  SELECT f.* FROM current_facts f JOIN ind USING (indicator_id)
  WHERE f.year = 2023 AND length(f.region_code) = 5 AND substr(f.region_code, 4, 1) = '1'
)
SELECT region_code, indicator_id, any_value(indicator_name) AS indicator_name,
       max(value) FILTER (WHERE is_total) AS value,
       nullif(array_to_string(list_sort(list_distinct(list(notes) FILTER (WHERE notes IS NOT NULL))), '; '), '') AS notes
FROM f JOIN ind USING (indicator_id)
GROUP BY region_code, indicator_id
