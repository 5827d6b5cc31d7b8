-- Facts by total, male and female from the exports carried in ready service replies.
WITH r AS (
  SELECT request_id, table_code, requested_at, string_split(object.content, chr(10)) AS parts
  FROM api_responses WHERE status.code = 0 AND object.content IS NOT NULL
), l AS (
  SELECT request_id, table_code, requested_at,
         CASE WHEN parts[len(parts)] = '' THEN list_slice(parts, 1, len(parts) - 1) ELSE parts END AS lines
  FROM r
), lines AS (
  SELECT request_id, table_code, requested_at, unnest(lines) AS line,
         unnest(range(len(lines))) AS line_no
  FROM l
), foot AS (
  SELECT request_id, min(line_no) AS footer FROM lines WHERE starts_with(line, '_') GROUP BY request_id
), rows AS (
  SELECT s.request_id, s.line_no, s.requested_at,
         CASE s.table_code WHEN '12411-03-03-4' THEN 1 WHEN '13111-07-05-4' THEN 17 WHEN '52111-01-02-4' THEN 22
              WHEN '44231-01-03-4' THEN 20 WHEN '13211-02-05-4' THEN 18 END AS indicator_id,
         string_split(regexp_replace(s.line, '\r$', ''), ';') AS f
  FROM lines s LEFT JOIN foot USING (request_id)
  WHERE regexp_matches(s.line, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (foot.footer IS NULL OR s.line_no < foot.footer)
), coded AS (
  SELECT *, CAST(regexp_extract(f[1], '^([0-9]{4})', 1) AS INTEGER) AS year,
         regexp_replace(f[2], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS region_code
  FROM rows WHERE len(f) >= 6 AND indicator_id IS NOT NULL
), status AS (
  SELECT regexp_replace(region_code, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS region_code,
         max(CAST(is_active AS INTEGER)) AS active
  FROM geography GROUP BY 1
), cells AS (
  SELECT c.region_code, c.year, c.indicator_id, c.requested_at, c.request_id, c.line_no, x.gender,
         regexp_replace(x.cell, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS t
  FROM coded c JOIN status st USING (region_code),
       (SELECT unnest([{'gender': 'total', 'cell': c.f[4]}, {'gender': 'male', 'cell': c.f[5]},
                       {'gender': 'female', 'cell': c.f[6]}]) AS x)
  WHERE st.active = 1
)
SELECT region_code, year, CAST(indicator_id AS BIGINT) AS indicator_id, gender,
       arg_max(CAST(t AS DECIMAL(20,4)), (requested_at, request_id, line_no)) AS value, gender = 'total' AS is_total
FROM cells WHERE regexp_full_match(t, '[+-]?[0-9]+')
GROUP BY region_code, year, indicator_id, gender
