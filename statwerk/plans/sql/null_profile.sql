-- Null, blank and negative counts and fill rates of legacy fact columns per indicator.
WITH c AS (
  SELECT indicator_id, 'value' AS column_name, value IS NULL AS is_null, false AS is_blank, value < 0 AS is_neg FROM facts_legacy
  UNION ALL SELECT indicator_id, 'gender', gender IS NULL, trim(gender, E' \t\n\r\x0B\f') = '', false FROM facts_legacy
  UNION ALL SELECT indicator_id, 'nationality', nationality IS NULL, trim(nationality, E' \t\n\r\x0B\f') = '', false FROM facts_legacy
  UNION ALL SELECT indicator_id, 'age_group', age_group IS NULL, trim(age_group, E' \t\n\r\x0B\f') = '', false FROM facts_legacy
  UNION ALL SELECT indicator_id, 'migration_background', migration_background IS NULL, trim(migration_background, E' \t\n\r\x0B\f') = '', false FROM facts_legacy
  UNION ALL SELECT indicator_id, 'notes', notes IS NULL, trim(notes, E' \t\n\r\x0B\f') = '', false FROM facts_legacy
  UNION ALL SELECT indicator_id, 'data_quality_flag', data_quality_flag IS NULL, trim(data_quality_flag, E' \t\n\r\x0B\f') = '', false FROM facts_legacy
)
SELECT indicator_id, column_name, count(*) AS rows,
       count(*) FILTER (WHERE is_null) AS nulls,
       count(*) FILTER (WHERE is_blank) AS blanks,
       count(*) FILTER (WHERE is_neg) AS negatives,
       CAST(count(*) - count(*) FILTER (WHERE is_null) - count(*) FILTER (WHERE is_blank) AS DOUBLE) / count(*) AS fill_rate
FROM c GROUP BY ALL
