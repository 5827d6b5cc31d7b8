-- State, line count and first data line of every saved service reply.
WITH r AS (
  SELECT *, status.code = 0 AND object.content IS NOT NULL AS ready,
         string_split(object.content, chr(10)) AS parts
  FROM api_responses
), l AS (
  SELECT *, CASE WHEN parts[len(parts)] = '' THEN list_slice(parts, 1, len(parts) - 1) ELSE parts END AS lines FROM r
)
SELECT request_id, table_code, CAST(requested_year AS INTEGER) AS requested_year,
       CASE WHEN ready THEN 'ready' WHEN status.code = 99 THEN 'started'
            WHEN status.code IN (98, 104) THEN 'pending' ELSE 'error' END AS state,
       CASE WHEN status.code = 99 THEN status.content END AS job_name,
       CAST(CASE WHEN ready THEN len(lines) ELSE 0 END AS INTEGER) AS line_count,
       CAST(CASE WHEN ready THEN nullif(list_position(
              list_transform(lines, lambda x: regexp_matches(x, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')), true), 0) - 1 END
            AS INTEGER) AS first_data_line
FROM l
