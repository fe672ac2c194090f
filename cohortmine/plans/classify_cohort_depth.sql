-- Depth of each wide export row: the last set level.
SELECT Patient_ID,
       CAST(CASE WHEN Level_4 IS NOT NULL THEN 4 WHEN Level_3 IS NOT NULL THEN 3 ELSE 2 END AS INTEGER) AS depth
FROM cohort_export
