-- Sources that delivered later than twice their usual interval, or no longer deliver.
WITH deliveries AS (
  SELECT DISTINCT source_system, indicator_code, extraction_timestamp AS delivered FROM load_log WHERE lower(status) = 'success'),
placed AS (
  SELECT *, row_number() OVER w AS number, lead(delivered) OVER w AS next_at, first_value(delivered) OVER w AS first_at
  FROM deliveries WINDOW w AS (PARTITION BY source_system, indicator_code ORDER BY delivered)),
judged AS (
  SELECT source_system, indicator_code, delivered AS last_delivery, next_at,
         (epoch_us(delivered) - epoch_us(first_at)) // ((number - 1) * 1000000) AS usual_seconds
  FROM placed WHERE number >= 3),
due AS (SELECT *, last_delivery + to_seconds(2 * usual_seconds) AS deadline FROM judged)
SELECT source_system, indicator_code, last_delivery, usual_seconds, deadline FROM due
WHERE deadline < (SELECT max(extraction_timestamp) FROM load_log) AND (next_at IS NULL OR next_at > deadline)
