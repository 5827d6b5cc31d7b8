-- Net business formation, churn and registration-to-deregistration ratio.
WITH r AS (SELECT region_code, year, value AS R FROM current_facts WHERE is_total AND indicator_id = 24),
d AS (SELECT region_code, year, value AS D FROM current_facts WHERE is_total AND indicator_id = 25)
SELECT region_code, year, R AS registrations, D AS deregistrations, R - D AS net,
       CASE WHEN R = 0 THEN NULL ELSE 100.0 * CAST(R - D AS DOUBLE) / CAST(R AS DOUBLE) END AS net_pct,
       CASE WHEN R + D = 0 THEN NULL ELSE 100.0 * CAST(D AS DOUBLE) / CAST(R + D AS DOUBLE) END AS churn_pct,
       CASE WHEN D = 0 THEN NULL ELSE CAST(R AS DOUBLE) / CAST(D AS DOUBLE) END AS ratio
FROM r JOIN d USING (region_code, year)
