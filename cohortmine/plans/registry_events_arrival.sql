-- Typed events of every registry line with a full 8-character key, with arrival time.
SELECT
    substring(value, 1, 8) AS entity_id,
    substring(value, 24, 1) AS segment,
    CASE WHEN regexp_full_match(trim(substring(value, 25, 3)), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(substring(value, 25, 3)) AS INTEGER) END AS measure,
    CASE WHEN regexp_full_match(trim(substring(value, 35, 2)), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(substring(value, 35, 2)) AS INTEGER) END AS seq,
    CASE WHEN regexp_full_match(trim(substring(value, 37, 2)), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(substring(value, 37, 2)) AS INTEGER) END AS month,
    CASE WHEN regexp_full_match(trim(substring(value, 39, 4)), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(substring(value, 39, 4)) AS INTEGER) END AS year,
    substring(value, 224, 1) AS status,
    CASE WHEN regexp_full_match(trim(substring(value, 230, 3)), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(substring(value, 230, 3)) AS INTEGER) END AS code,
    substring(value, 234, 1) AS attribute,
    source_path,
    line_number,
    received_at
FROM registry_lines
WHERE length(value) >= 8
