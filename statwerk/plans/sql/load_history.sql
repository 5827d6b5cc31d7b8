-- Last successful load and record totals per source system and indicator code.
SELECT source_system, indicator_code,
       max(CASE WHEN lower(status) = 'success' THEN CAST(extraction_timestamp AS TIMESTAMP) END) AS last_success,
       count(*) AS loads,
       count(*) FILTER (WHERE lower(status) = 'success') AS successes,
       coalesce(sum(CASE WHEN lower(status) = 'success' THEN records_extracted END), 0) AS records_total,
       coalesce(sum(records_failed), 0) AS records_failed_total
FROM load_log GROUP BY ALL
