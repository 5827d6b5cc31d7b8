-- GDP, GDP per worker and value added (indicators 29-40) from exports with two header rows.
WITH l AS (
  SELECT file_path, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS line
  FROM export_lines WHERE file_path LIKE '%/82711-01i/%'
), heads AS (
  SELECT file_path,
         max(CASE WHEN line_no = 7 THEN string_split(line, ';') END) AS u,
         max(CASE WHEN line_no = 8 THEN string_split(line, ';') END) AS lw
  FROM l WHERE line_no IN (7, 8) GROUP BY file_path
), loadable AS (
  SELECT file_path FROM heads
  WHERE len(list_filter(range(4, greatest(coalesce(len(u), 0), coalesce(len(lw), 0)) + 1),
                        lambda i: coalesce(u[i], '') <> '' OR coalesce(lw[i], '') <> '')) >= 12
), foot AS (
  SELECT file_path, min(line_no) AS footer FROM l WHERE line_no >= 10 AND starts_with(line, '_') GROUP BY file_path
), r AS (
  SELECT l.file_path, l.line_no, string_split(regexp_replace(l.line, '"[^"]*"', 'Q', 'g'), ';') AS f
  FROM l JOIN loadable USING (file_path) LEFT JOIN foot USING (file_path)
  WHERE l.line_no >= 10 AND (foot.footer IS NULL OR l.line_no < foot.footer)
), coded AS (
  SELECT file_path, line_no, f,
         regexp_replace(regexp_replace(f[2], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g'), '\.0$', '') AS region_code,
         TRY_CAST(regexp_replace(f[1], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS INTEGER) AS year
  FROM r WHERE len(f) >= 15
), status AS (
  SELECT regexp_replace(region_code, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS region_code,
         max(CAST(is_active AS INTEGER)) AS active
  FROM geography GROUP BY 1
), cells AS (
  SELECT c.file_path, c.line_no, c.region_code, c.year, 29 + k AS indicator_id,
         regexp_replace(c.f[4 + k], '[\s\x{A0}]', '', 'g') AS t0
  FROM coded c JOIN status s USING (region_code), range(0, 12) AS g(k)
  WHERE (c.region_code = 'DG' OR starts_with(c.region_code, '05')) AND s.active = 1 AND c.year IS NOT NULL
), parsed AS (
  SELECT *, CASE WHEN contains(t0, ',') THEN replace(replace(t0, '.', ''), ',', '.') ELSE t0 END AS t FROM cells
)
SELECT region_code, year, CAST(indicator_id AS BIGINT) AS indicator_id, 'total' AS category,
       arg_max(CAST(t AS DECIMAL(20,4)), (file_path, line_no)) AS value, true AS is_total
FROM parsed
WHERE regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY region_code, year, indicator_id
