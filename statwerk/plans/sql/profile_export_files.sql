-- One row per raw export file: source table, year, size, line endings and data lines.
WITH l AS (
  SELECT file_path, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS clean
  FROM export_lines
), s AS (
  SELECT *, list_transform(regexp_extract_all(clean || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
                           lambda x: CASE WHEN regexp_full_match(x, '".*"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM l
), d AS (
  SELECT *, regexp_replace(regexp_replace(f[2], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g'), '\.0$', '') AS code
  FROM s
), parts AS (
  SELECT file_path, string_split(file_path, '/') AS p FROM (SELECT DISTINCT file_path FROM export_lines)
)
SELECT d.file_path,
       p[list_position(p, 'exports') + 1] AS source_table,
       TRY_CAST(p[list_position(p, 'exports') + 2] AS INTEGER) AS year,
       count(*) AS line_count,
       coalesce(bool_or(line_no = 0 AND starts_with(line, chr(65279))), false) AS has_bom,
       coalesce(bool_or(suffix(line, chr(13))), false) AS crlf,
       count(*) FILTER (WHERE len(f) >= 8 AND (regexp_full_match(code, '[0-9]+') OR code = 'DG')) AS data_lines,
       count(*) FILTER (WHERE len(f) >= 8 AND (regexp_full_match(code, '[0-9]+') OR code = 'DG')) > 0 AS has_data
FROM d JOIN parts USING (file_path)
GROUP BY d.file_path, p
