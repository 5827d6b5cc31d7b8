-- Employees (92), median wage (93) and six bracket counts (94) per region and sector, sheet 8.3.
WITH codes AS (
  SELECT DISTINCT regexp_replace(region_code, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS region_code
  FROM geography
), r AS (
  SELECT file_path, row_no, cells,
         CAST(regexp_extract(file_path, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2) AS INTEGER) AS year,
         regexp_replace(cells[1], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS region_code,
         regexp_replace(cells[3], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS label
  FROM wage_sheets WHERE sheet = '8.3' AND row_no >= 10
), s AS (
  SELECT r.*, CASE WHEN label = 'Insgesamt' THEN 'total' ELSE 'sector:' || replace(lower(label), ' ', '_') END AS sector
  FROM r SEMI JOIN codes USING (region_code)
), cells AS (
  SELECT s.file_path, s.row_no, s.region_code, s.year, x.indicator_id,
         CASE WHEN x.bracket IS NULL THEN s.sector
              WHEN s.sector = 'total' THEN 'bracket:' || x.bracket
              ELSE s.sector || '|bracket:' || x.bracket END AS category,
         regexp_replace(x.cell, '[,\s\x{A0}]', '', 'g') AS t
  FROM s,
       (SELECT unnest([
          {'indicator_id': 92, 'bracket': NULL, 'cell': s.cells[4]},
          {'indicator_id': 93, 'bracket': NULL, 'cell': s.cells[11]},
          {'indicator_id': 94, 'bracket': 1, 'cell': s.cells[5]}, {'indicator_id': 94, 'bracket': 2, 'cell': s.cells[6]},
          {'indicator_id': 94, 'bracket': 3, 'cell': s.cells[7]}, {'indicator_id': 94, 'bracket': 4, 'cell': s.cells[8]},
          {'indicator_id': 94, 'bracket': 5, 'cell': s.cells[9]}, {'indicator_id': 94, 'bracket': 6, 'cell': s.cells[10]}]) AS x)
)
SELECT region_code, year, CAST(indicator_id AS BIGINT) AS indicator_id, category,
       arg_max(CAST(t AS DECIMAL(20,4)), (file_path, row_no)) AS value, category = 'total' AS is_total
FROM cells WHERE regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
GROUP BY region_code, year, indicator_id, category
