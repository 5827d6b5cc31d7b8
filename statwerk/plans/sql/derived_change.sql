-- Year-on-year change of the labour share, compensation (41) over GDP (29).
WITH s AS (
  SELECT c.region_code, c.year, 100.0 * CAST(c.value AS DOUBLE) / CAST(g.value AS DOUBLE) AS labour_share
  FROM (SELECT * FROM current_facts WHERE is_total AND indicator_id = 41) c
  JOIN (SELECT * FROM current_facts WHERE is_total AND indicator_id = 29) g USING (region_code, year)
  WHERE g.value <> 0
)
SELECT region_code, year, labour_share,
       lag(year) OVER w AS prev_year, lag(labour_share) OVER w AS prev_share,
       labour_share - lag(labour_share) OVER w AS change_pp
FROM s WINDOW w AS (PARTITION BY region_code ORDER BY year)
