-- The wide export with ages as decimal numbers.
SELECT Patient_ID, Sex, Level_1, Level_2, Level_3, Level_4,
       CASE WHEN regexp_full_match(trim(Age_1), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(Age_1) AS DOUBLE) END AS Age_1,
       CASE WHEN regexp_full_match(trim(Age_2), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(Age_2) AS DOUBLE) END AS Age_2,
       CASE WHEN regexp_full_match(trim(Age_3), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(Age_3) AS DOUBLE) END AS Age_3,
       CASE WHEN regexp_full_match(trim(Age_4), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(Age_4) AS DOUBLE) END AS Age_4
FROM cohort_export
