-- Last load time, recent rows and a re-extract status per catalogue indicator, as of 2025-03-01.
WITH s AS (
  SELECT indicator_id, max(CAST(loaded_at AS TIMESTAMP)) AS last_loaded, count(*) AS n,
         count(*) FILTER (WHERE loaded_at BETWEEN TIMESTAMP '2025-03-01' - INTERVAL 30 DAY AND TIMESTAMP '2025-03-01') AS recent_rows,
         count(*) FILTER (WHERE notes IS NULL
                          OR regexp_replace(notes, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') = '') AS rows_without_notes
  FROM facts_legacy GROUP BY indicator_id
)
SELECT i.indicator_id, s.last_loaded, coalesce(s.recent_rows, 0) AS recent_rows,
       coalesce(s.rows_without_notes, 0) AS rows_without_notes,
       CASE WHEN s.n IS NULL THEN 'NOT_EXTRACTED'
            WHEN CAST(s.last_loaded AS DATE) = DATE '2025-03-01' THEN 'LOADED_TODAY'
            WHEN s.rows_without_notes = s.n THEN 'NEEDS_REEXTRACT' ELSE 'OK' END AS status
FROM indicators i LEFT JOIN s USING (indicator_id)
