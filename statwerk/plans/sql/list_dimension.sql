-- Active municipalities whose name contains the search text BACH, ignoring case.
SELECT geo_id, region_code, name AS region_name
FROM (SELECT *, regexp_replace(region_name, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS name FROM geography)
WHERE region_type = 'municipality' AND is_active AND contains(lower(name), lower('BACH'))
