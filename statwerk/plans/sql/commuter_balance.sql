-- Commuter in/out balance with band and rank by net.
WITH b AS (
  SELECT i.region_code, i.year, i.value AS incoming, o.value AS outgoing,
         i.value - o.value AS net, i.value + o.value AS volume
  FROM current_facts i JOIN current_facts o
    ON o.region_code = i.region_code AND o.year = i.year AND o.indicator_id = 102 AND o.is_total
  WHERE i.indicator_id = 101 AND i.is_total
)
SELECT region_code, year, incoming, outgoing, net, volume,
       CASE WHEN incoming = 0 THEN NULL ELSE 100.0 * CAST(net AS DOUBLE) / CAST(incoming AS DOUBLE) END AS net_pct_of_in,
       CASE WHEN net > 50000 THEN 'Major Job Center' WHEN net > 10000 THEN 'Job Center'
            WHEN net > -10000 THEN 'Balanced' WHEN net > -50000 THEN 'Bedroom Community'
            ELSE 'Major Bedroom Community' END AS band,
       CASE WHEN incoming > 0 AND outgoing > 0 THEN
         CAST(rank() OVER (PARTITION BY year, incoming > 0 AND outgoing > 0 ORDER BY net DESC) AS INTEGER) END AS net_rank
FROM b
