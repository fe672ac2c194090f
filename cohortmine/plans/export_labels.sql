-- The four stripped level labels of each export row, NULLs kept.
SELECT Patient_ID,
       [regexp_replace(Level_1, '_[0-9]+$', ''), regexp_replace(Level_2, '_[0-9]+$', ''),
        regexp_replace(Level_3, '_[0-9]+$', ''), regexp_replace(Level_4, '_[0-9]+$', '')] AS labels
FROM cohort_export
