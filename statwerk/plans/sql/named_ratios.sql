-- Derived ratio indicators from pairs of totals.
WITH t AS (SELECT region_code, year, indicator_id, CAST(value AS DOUBLE) AS v FROM current_facts WHERE is_total),
w AS (
  SELECT region_code, year,
         max(v) FILTER (WHERE indicator_id = 29) AS i29, max(v) FILTER (WHERE indicator_id = 41) AS i41,
         max(v) FILTER (WHERE indicator_id = 56) AS i56, max(v) FILTER (WHERE indicator_id = 57) AS i57,
         max(v) FILTER (WHERE indicator_id = 58) AS i58, max(v) FILTER (WHERE indicator_id = 62) AS i62,
         max(v) FILTER (WHERE indicator_id = 63) AS i63, max(v) FILTER (WHERE indicator_id = 72) AS i72,
         max(v) FILTER (WHERE indicator_id = 73) AS i73, max(v) FILTER (WHERE indicator_id = 74) AS i74,
         max(v) FILTER (WHERE indicator_id = 75) AS i75, max(v) FILTER (WHERE indicator_id = 84) AS i84,
         max(v) FILTER (WHERE indicator_id = 85) AS i85
  FROM t GROUP BY region_code, year
), r(ratio_name, region_code, year, num, den, digits) AS (
  SELECT 'labour_share', region_code, year, 100 * i41, i29, 1 FROM w WHERE i41 IS NOT NULL AND i29 IS NOT NULL
  UNION ALL SELECT 'motorway_share', region_code, year, 100 * i63, i62, 2 FROM w WHERE i63 IS NOT NULL AND i62 IS NOT NULL
  UNION ALL SELECT 'effective_tax_rate', region_code, year, 100 * i58, i57, 2 FROM w WHERE i58 IS NOT NULL AND i57 IS NOT NULL
  UNION ALL SELECT 'income_per_taxpayer', region_code, year, i57, i56, 2 FROM w WHERE i57 IS NOT NULL AND i56 IS NOT NULL
  UNION ALL SELECT 'tax_per_taxpayer', region_code, year, i58, i56, 2 FROM w WHERE i58 IS NOT NULL AND i56 IS NOT NULL
  UNION ALL SELECT 'home_care_share', region_code, year, 100 * i75, i72, 2 FROM w WHERE i75 IS NOT NULL AND i72 IS NOT NULL
  UNION ALL SELECT 'institutional_care_share', region_code, year, 100 * (i73 + i74), i72, 2 FROM w
            WHERE i73 IS NOT NULL AND i74 IS NOT NULL AND i72 IS NOT NULL
  UNION ALL SELECT 'beds_per_hospital', region_code, year, i85, i84, 1 FROM w WHERE i85 IS NOT NULL AND i84 IS NOT NULL
)
SELECT ratio_name, region_code, year, CASE WHEN den = 0 THEN NULL ELSE num / den END AS value,
       CAST(digits AS INTEGER) AS digits
FROM r
