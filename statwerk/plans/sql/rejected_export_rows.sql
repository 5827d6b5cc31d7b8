-- In-scope export data rows whose region is unknown to geography or inactive.
WITH l AS (
  SELECT file_path, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS line,
         CASE WHEN file_path LIKE '%/52111-01-02-4/%' THEN 'est' WHEN file_path LIKE '%/22421-02i/%' THEN 'care'
              WHEN file_path LIKE '%/82711-01i/%' THEN 'gdp' END AS layout
  FROM export_lines
), s AS (
  SELECT *, list_transform(regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
                           lambda x: CASE WHEN regexp_full_match(x, '".*"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM l WHERE layout IS NOT NULL
), start AS (
  SELECT file_path, any_value(layout) AS layout,
         CASE any_value(layout) WHEN 'est' THEN 6 WHEN 'gdp' THEN 10
              ELSE min(line_no) FILTER (WHERE trim(f[5]) = 'Anzahl') + 1 END AS first_line
  FROM s GROUP BY file_path
), foot AS (
  SELECT s.file_path, min(s.line_no) AS footer FROM s JOIN start USING (file_path)
  WHERE s.line_no >= start.first_line AND starts_with(s.line, '_') GROUP BY s.file_path
), rows AS (
  SELECT s.file_path, s.line_no,
         regexp_replace(regexp_replace(s.f[2], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g'), '\.0$', '') AS region_code
  FROM s JOIN start USING (file_path) LEFT JOIN foot USING (file_path)
  WHERE s.line_no >= start.first_line AND (foot.footer IS NULL OR s.line_no < foot.footer)
    AND len(s.f) >= CASE start.layout WHEN 'gdp' THEN 15 ELSE 8 END
), status AS (
  SELECT regexp_replace(region_code, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS region_code,
         max(CAST(is_active AS INTEGER)) AS active
  FROM geography GROUP BY 1
)
SELECT r.file_path, CAST(r.line_no AS INTEGER) AS line_no, r.region_code,
       CASE WHEN st.active IS NULL THEN 'unknown_region' ELSE 'inactive_region' END AS reason
FROM rows r LEFT JOIN status st USING (region_code)
WHERE (r.region_code = 'DG' OR starts_with(r.region_code, '05')) AND (st.active IS NULL OR st.active = 0)
