-- Low-wage employees (98 count, 99 percent) under three thresholds and all employees (100), sheet 8.5.
WITH codes AS (
  SELECT DISTINCT regexp_replace(region_code, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS region_code
  FROM geography
), r AS (
  SELECT file_path, row_no, cells,
         CAST(regexp_extract(file_path, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2) AS INTEGER) AS year,
         regexp_replace(cells[1], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS region_code
  FROM wage_sheets WHERE sheet = '8.5' AND row_no >= 10
), cells AS (
  SELECT r.file_path, r.row_no, r.region_code, r.year, x.indicator_id, x.category,
         regexp_replace(x.cell, '[,\s\x{A0}]', '', 'g') AS t
  FROM r SEMI JOIN codes USING (region_code),
       (SELECT unnest([
          {'indicator_id': 100, 'category': 'total', 'cell': r.cells[3]},
          {'indicator_id': 98, 'category': 'threshold:national', 'cell': r.cells[4]},
          {'indicator_id': 99, 'category': 'threshold:national', 'cell': r.cells[5]},
          {'indicator_id': 98, 'category': 'threshold:west', 'cell': r.cells[6]},
          {'indicator_id': 99, 'category': 'threshold:west', 'cell': r.cells[7]},
          {'indicator_id': 98, 'category': 'threshold:east', 'cell': r.cells[8]},
          {'indicator_id': 99, 'category': 'threshold:east', 'cell': r.cells[9]}]) AS x)
)
SELECT region_code, year, CAST(indicator_id AS BIGINT) AS indicator_id, category,
       arg_max(CAST(t AS DECIMAL(20,4)), (file_path, row_no)) AS value, category = 'total' AS is_total
FROM cells WHERE regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
GROUP BY region_code, year, indicator_id, category
