-- Regional (26) against state (41) accounts of employee compensation.
SELECT region_code, year, r.value AS regional, s.value AS state, s.value - r.value AS gap,
       CASE WHEN r.value = 0 THEN NULL ELSE 100.0 * CAST(s.value - r.value AS DOUBLE) / CAST(r.value AS DOUBLE) END AS gap_pct,
       abs(s.value - r.value) < 100 AS agree
FROM (SELECT * FROM current_facts WHERE is_total AND indicator_id = 26) r
JOIN (SELECT * FROM current_facts WHERE is_total AND indicator_id = 41) s USING (region_code, year)
