-- The nine fixed-width fields of every registry line as untrimmed text.
SELECT substring(value, 1, 8) AS entity_id, substring(value, 24, 1) AS segment,
       substring(value, 25, 3) AS measure, substring(value, 35, 2) AS seq,
       substring(value, 37, 2) AS month, substring(value, 39, 4) AS year,
       substring(value, 224, 1) AS status, substring(value, 230, 3) AS code,
       substring(value, 234, 1) AS attribute, source_path, line_number
FROM registry_lines
