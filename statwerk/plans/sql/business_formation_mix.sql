-- Share of genuine new businesses, net relocation and succession share.
WITH f AS (SELECT * FROM current_facts WHERE indicator_id IN (24, 25)),
c AS (
  SELECT region_code, year,
         max(value) FILTER (WHERE indicator_id = 24 AND is_total) AS R,
         max(value) FILTER (WHERE indicator_id = 24 AND category = 'registration:new') AS new,
         max(value) FILTER (WHERE indicator_id = 24 AND category = 'registration:founding') AS founding,
         max(value) FILTER (WHERE indicator_id = 24 AND category = 'registration:move_in') AS move_in,
         max(value) FILTER (WHERE indicator_id = 24 AND category = 'registration:takeover') AS takeover,
         max(value) FILTER (WHERE indicator_id = 25 AND category = 'deregistration:move_out') AS move_out,
         max(value) FILTER (WHERE indicator_id = 25 AND category = 'deregistration:handover') AS handover
  FROM f GROUP BY region_code, year
)
SELECT region_code, year, R AS registrations,
       CASE WHEN R = 0 THEN NULL ELSE 100.0 * CAST(new + founding AS DOUBLE) / CAST(R AS DOUBLE) END AS new_share_pct,
       CASE WHEN R = 0 THEN NULL ELSE 100.0 * CAST(takeover + handover AS DOUBLE) / CAST(R AS DOUBLE) END AS succession_pct,
       move_in - move_out AS net_relocation,
       CASE WHEN move_in - move_out > 0 THEN 'Net Attractor' WHEN move_in - move_out <= 0 THEN 'Net Loser' END AS relocation_label
FROM c WHERE R IS NOT NULL
