-- Commuter file profile: year, direction, size, kind and files per year and direction.
WITH f AS (
  SELECT file_path,
         CAST(arg_min(regexp_extract(line, '(Gebietsstand|Area status|Berichtsmonat).*?([0-9]{4})', 2), line_no)
              FILTER (WHERE line_no <= 10 AND regexp_matches(line, '(Gebietsstand|Area status|Berichtsmonat).*?[0-9]{4}')) AS INTEGER) AS year,
         max(CASE WHEN line_no = 11 THEN trim(replace(split_part(line, ';', 1), '"', '')) END) AS header,
         count(*) AS line_count
  FROM commuter_lines GROUP BY file_path
), g AS (
  SELECT file_path, year,
         CASE header WHEN 'Arbeitsort' THEN 'incoming' WHEN 'Wohnort' THEN 'outgoing' ELSE 'unknown' END AS direction,
         line_count, CASE WHEN line_count > 1000 THEN 'detailed' ELSE 'summary' END AS kind
  FROM f
)
SELECT file_path, year, direction, line_count, kind,
       count(*) OVER (PARTITION BY year, direction) AS files_same_year_direction
FROM g
