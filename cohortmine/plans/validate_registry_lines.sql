-- One row per (line, failed layout check).
WITH f AS (
    SELECT source_path, line_number, value,
           substring(value, 1, 8) AS id, substring(value, 230, 3) AS code
    FROM registry_lines
), checks AS (
    SELECT source_path, line_number, 'short' AS reason FROM f WHERE length(value) < 234
    UNION ALL
    SELECT source_path, line_number, 'blank_id' FROM f WHERE id = '        '
    UNION ALL
    SELECT source_path, line_number, 'bad_id' FROM f
    WHERE NOT regexp_full_match(id, '[0-9]{8}') AND id <> '        '
    UNION ALL
    SELECT source_path, line_number, 'bad_number' FROM f
    WHERE NOT (regexp_full_match(substring(value, 25, 3), '[0-9]{3}')
               AND regexp_full_match(substring(value, 35, 2), '[0-9]{2}')
               AND regexp_full_match(substring(value, 37, 2), '[0-9]{2}')
               AND regexp_full_match(substring(value, 39, 4), '[0-9]{4}')
               AND regexp_full_match(code, '[0-9]{3}'))
    UNION ALL
    SELECT source_path, line_number, 'bad_status' FROM f
    WHERE substring(value, 224, 1) NOT IN ('1', '2', '3', '4', '5', '6')
    UNION ALL
    SELECT source_path, line_number, 'unknown_code' FROM f
    WHERE regexp_full_match(code, '[0-9]{3}')
      AND NOT EXISTS (SELECT 1 FROM site_codes s WHERE s.code = CAST(f.code AS INTEGER))
)
SELECT * FROM checks
