-- Current facts lacking the breakdown their indicator's subcategory calls for.
WITH rules(sub, allowed, total_ok, expected_key) AS (
  VALUES ('sector', ['sector'], true, 'sector'),
         ('establishments', ['size', 'section'], true, 'size or section'),
         ('care', ['care_level'], true, 'care_level'),
         ('hospitals', ['operator'], true, 'operator'),
         ('income_tax_bracket', ['bracket'], false, 'bracket'),
         ('employment_rate', ['employment_status'], false, 'employment_status')
), f AS (
  SELECT f.*, r.allowed, r.total_ok, r.expected_key,
         list_transform(string_split(f.category, '|'), lambda p: split_part(p, ':', 1)) AS keys
  FROM current_facts f
  JOIN indicators i ON i.indicator_id = f.indicator_id
  JOIN rules r ON r.sub = i.indicator_subcategory
)
SELECT region_code, year, indicator_id, gender, nationality, age_group, migration_background, category, expected_key
FROM f
WHERE NOT ((total_ok AND is_total) OR list_has_any(keys, allowed))
