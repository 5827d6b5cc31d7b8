-- Every indicator's total facts at the newest fact year, tagged with the source table.
SELECT f.region_code, f.indicator_id, i.indicator_code, i.source_table_id, f.year, f.value
FROM current_facts f
LEFT JOIN indicators i ON i.indicator_id = f.indicator_id
WHERE f.is_total AND f.year = (SELECT max(year) FROM current_facts)
