-- Every decoded line with its five numeric fields typed.
SELECT entity_id, segment,
       CASE WHEN regexp_full_match(trim(measure), '[+-]?[0-9]+') THEN TRY_CAST(trim(measure) AS INTEGER) END AS measure,
       CASE WHEN regexp_full_match(trim(seq), '[+-]?[0-9]+') THEN TRY_CAST(trim(seq) AS INTEGER) END AS seq,
       CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+') THEN TRY_CAST(trim(month) AS INTEGER) END AS month,
       CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
       status,
       CASE WHEN regexp_full_match(trim(code), '[+-]?[0-9]+') THEN TRY_CAST(trim(code) AS INTEGER) END AS code,
       attribute, source_path, line_number
FROM ({decoded_lines}) d
