-- Establishments by size (indicator 22) from the semicolon exports.
WITH l AS (
  SELECT file_path, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS line
  FROM export_lines WHERE file_path LIKE '%/52111-01-02-4/%'
), foot AS (
  SELECT file_path, min(line_no) AS footer FROM l WHERE line_no >= 6 AND starts_with(line, '_') GROUP BY file_path
), r AS (
  SELECT l.file_path, l.line_no, string_split(regexp_replace(l.line, '"[^"]*"', 'Q', 'g'), ';') AS f
  FROM l LEFT JOIN foot USING (file_path)
  WHERE l.line_no >= 6 AND (foot.footer IS NULL OR l.line_no < foot.footer)
), coded AS (
  SELECT file_path, line_no, f,
         regexp_replace(regexp_replace(f[2], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g'), '\.0$', '') AS region_code,
         TRY_CAST(regexp_replace(f[1], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS INTEGER) AS year
  FROM r WHERE len(f) >= 8
), status AS (
  SELECT regexp_replace(region_code, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS region_code,
         max(CAST(is_active AS INTEGER)) AS active
  FROM geography GROUP BY 1
), cells AS (
  SELECT c.file_path, c.line_no, c.region_code, c.year, x.category,
         regexp_replace(x.cell, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS t
  FROM coded c JOIN status s USING (region_code),
       (SELECT unnest([
          {'category': 'total', 'cell': c.f[4]}, {'category': 'size:0_10', 'cell': c.f[5]},
          {'category': 'size:10_50', 'cell': c.f[6]}, {'category': 'size:50_250', 'cell': c.f[7]},
          {'category': 'size:250_plus', 'cell': c.f[8]}]) AS x)
  WHERE (c.region_code = 'DG' OR starts_with(c.region_code, '05')) AND s.active = 1 AND c.year IS NOT NULL
)
SELECT region_code, year, CAST(22 AS BIGINT) AS indicator_id, 'total' AS gender, 'total' AS nationality,
       'total' AS age_group, 'total' AS migration_background, category,
       arg_max(CAST(t AS DECIMAL(20,4)), (file_path, line_no)) AS value, category = 'total' AS is_total
FROM cells
WHERE regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY region_code, year, category
