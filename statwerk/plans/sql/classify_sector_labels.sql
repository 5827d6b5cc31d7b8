-- Sector labels of the wage workbooks grouped into broad branch groups by keyword.
WITH l AS (
  SELECT DISTINCT regexp_replace(cells[3], '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS label
  FROM wage_sheets WHERE sheet = '8.3' AND row_no >= 10 AND len(cells) >= 11
)
SELECT label,
       CASE WHEN contains(lower(label), 'insgesamt') THEN 'total'
            WHEN regexp_matches(lower(label), 'verarbeitend|bergbau|energie|wasser|bau') THEN 'industry'
            WHEN regexp_matches(lower(label), 'handel|verkehr|gastgewerbe|information') THEN 'trade_transport'
            WHEN regexp_matches(lower(label), 'finanz|grundstück|freiberuf|wirtschaftliche') THEN 'business_services'
            WHEN regexp_matches(lower(label), 'verwaltung|erziehung|gesundheit') THEN 'public_services'
            ELSE 'other' END AS branch_group
FROM l
