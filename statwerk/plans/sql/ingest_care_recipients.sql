-- Care recipients (indicators 72-75) by care level from the semicolon exports.
-- Fields are split on ; outside double quotes; a quoted field loses its quotes.
WITH l AS (
  SELECT file_path, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS line
  FROM export_lines WHERE file_path LIKE '%/22421-02i/%'
), s AS (
  SELECT file_path, line_no, line,
         list_transform(regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
                        lambda x: CASE WHEN regexp_full_match(x, '".*"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM l
), start AS (
  SELECT file_path, min(line_no) + 1 AS first_line FROM s
  WHERE trim(f[5]) = 'Anzahl' GROUP BY file_path
), foot AS (
  SELECT s.file_path, min(s.line_no) AS footer FROM s JOIN start USING (file_path)
  WHERE s.line_no >= start.first_line AND starts_with(s.line, '_') GROUP BY s.file_path
), coded AS (
  SELECT s.file_path, s.line_no, s.f,
         regexp_replace(regexp_replace(s.f[2], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g'), '\.0$', '') AS region_code,
         TRY_CAST(regexp_extract(regexp_replace(s.f[1], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g'),
                                 '^(\d{4})-\d{2}-\d{2}', 1) AS INTEGER) AS year,
         regexp_replace(s.f[4], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS level_text
  FROM s JOIN start USING (file_path) LEFT JOIN foot USING (file_path)
  WHERE s.line_no >= start.first_line AND (foot.footer IS NULL OR s.line_no < foot.footer) AND len(s.f) >= 8
), status AS (
  SELECT regexp_replace(region_code, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS region_code,
         max(CAST(is_active AS INTEGER)) AS active
  FROM geography GROUP BY 1
), cells AS (
  SELECT c.file_path, c.line_no, c.region_code, c.year,
         CASE WHEN c.level_text = 'Insgesamt' THEN 'total'
              WHEN regexp_full_match(c.level_text, 'Pflegegrad [0-9]+')
              THEN 'care_level:' || regexp_extract(c.level_text, '([0-9]+)$', 1) END AS category,
         x.indicator_id,
         regexp_replace(x.cell, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS t
  FROM coded c JOIN status st USING (region_code),
       (SELECT unnest([{'indicator_id': 72, 'cell': c.f[5]}, {'indicator_id': 73, 'cell': c.f[6]},
                       {'indicator_id': 74, 'cell': c.f[7]}, {'indicator_id': 75, 'cell': c.f[8]}]) AS x)
  WHERE (c.region_code = 'DG' OR starts_with(c.region_code, '05')) AND st.active = 1 AND c.year IS NOT NULL
), nums AS (
  SELECT *, replace(regexp_replace(t, '[\s\x{A0}]', '', 'g'), ',', '.') AS n FROM cells
  WHERE category IS NOT NULL AND t NOT IN ('', '-', '.', '...', 'x', '/', '–')
)
SELECT region_code, year, CAST(indicator_id AS BIGINT) AS indicator_id, 'total' AS gender, 'total' AS nationality,
       'total' AS age_group, 'total' AS migration_background, category,
       arg_max(CAST(n AS DECIMAL(20,4)), (file_path, line_no)) AS value, category = 'total' AS is_total
FROM nums
WHERE regexp_full_match(n, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY region_code, year, indicator_id, category
