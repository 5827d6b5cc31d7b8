-- Incoming (101) and outgoing (102) commuters with six breakdowns from the summary commuter files.
WITH l AS (
  SELECT file_path, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS line
  FROM commuter_lines
), s AS (
  SELECT *, list_transform(regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
                           lambda x: CASE WHEN regexp_full_match(x, '".*"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f,
         regexp_extract(regexp_extract(line, '(?:Gebietsstand|Area status|Berichtsmonat)(.*)', 1),
                        '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2) AS year_text
  FROM l
), files AS (
  SELECT file_path, count(*) AS line_count,
         arg_min(year_text, line_no) FILTER (WHERE line_no <= 10 AND year_text <> '') AS year_text,
         max(trim(f[1])) FILTER (WHERE line_no = 11) AS header
  FROM s GROUP BY file_path
), loadable AS (
  SELECT file_path, CAST(year_text AS INTEGER) AS year,
         CASE header WHEN 'Arbeitsort' THEN 101 ELSE 102 END AS indicator_id
  FROM files WHERE year_text IS NOT NULL AND line_count <= 1000 AND header IN ('Arbeitsort', 'Wohnort')
), rows AS (
  SELECT s.file_path, s.line_no, s.f, ld.year, ld.indicator_id,
         regexp_replace(regexp_replace(s.f[2], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g'), '\.0$', '') AS region_code
  FROM s JOIN loadable ld USING (file_path)
  WHERE s.line_no > 11 AND len(s.f) >= 10 AND trim(s.f[4]) = '0'
), codes AS (
  SELECT DISTINCT regexp_replace(region_code, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS region_code
  FROM geography
), cells AS (
  SELECT r.file_path, r.line_no, r.region_code, r.year, r.indicator_id, x.gender, x.nationality, x.category,
         replace(trim(x.cell), '.', '') AS t
  FROM rows r SEMI JOIN codes USING (region_code),
       (SELECT unnest([
          {'gender': 'total', 'nationality': 'total', 'category': 'total', 'cell': r.f[5]},
          {'gender': 'male', 'nationality': 'total', 'category': 'total', 'cell': r.f[6]},
          {'gender': 'female', 'nationality': 'total', 'category': 'total', 'cell': r.f[7]},
          {'gender': 'total', 'nationality': 'german', 'category': 'total', 'cell': r.f[8]},
          {'gender': 'total', 'nationality': 'foreign', 'category': 'total', 'cell': r.f[9]},
          {'gender': 'total', 'nationality': 'total', 'category': 'group:trainees', 'cell': r.f[10]}]) AS x)
)
SELECT region_code, year, CAST(indicator_id AS BIGINT) AS indicator_id, gender, nationality, category,
       arg_max(CAST(t AS DECIMAL(20,4)), (file_path, line_no)) AS value,
       gender = 'total' AND nationality = 'total' AND category = 'total' AS is_total
FROM cells WHERE regexp_full_match(t, '[+-]?[0-9]+')
GROUP BY region_code, year, indicator_id, gender, nationality, category
