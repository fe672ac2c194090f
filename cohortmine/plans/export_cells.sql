-- One row per non-NULL level cell of the wide export, with its typed age.
SELECT Patient_ID, Sex, position, raw, measure FROM (
    SELECT Patient_ID, Sex, 1 AS position, Level_1 AS raw, Age_1 AS measure FROM ({read_cohort_export}) w
    UNION ALL SELECT Patient_ID, Sex, 2, Level_2, Age_2 FROM ({read_cohort_export}) w
    UNION ALL SELECT Patient_ID, Sex, 3, Level_3, Age_3 FROM ({read_cohort_export}) w
    UNION ALL SELECT Patient_ID, Sex, 4, Level_4, Age_4 FROM ({read_cohort_export}) w
) x WHERE raw IS NOT NULL
