-- The cohort in the wide layout with position-tagged levels.
SELECT entity_id AS Patient_ID, segment AS Sex,
       categories[1] || '_1' AS Level_1, categories[2] || '_2' AS Level_2,
       categories[3] || '_3' AS Level_3, categories[4] || '_4' AS Level_4,
       measures[1] AS Age_1, measures[2] AS Age_2, measures[3] AS Age_3, measures[4] AS Age_4
FROM ({build_cohort}) c
