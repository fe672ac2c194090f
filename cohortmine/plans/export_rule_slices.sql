-- Row counts of the fifteen exported rule slices.
WITH fam AS (SELECT 'family_' || focus AS slice FROM ({tagged_family_rules}) t),
dir AS (SELECT focus || '_' || side AS slice FROM ({directional_focus_rules}) d),
names AS (
    SELECT 'family_' || f AS slice FROM (VALUES ('Breast'), ('Prostate'), ('Lung'), ('Colon'), ('Lymphoma')) a(f)
    UNION ALL
    SELECT f || '_' || s FROM (VALUES ('Prostate'), ('Breast'), ('Lung'), ('Colon'), ('Bladder')) a(f),
                              (VALUES ('antecedent'), ('consequent')) b(s)
), allrows AS (SELECT slice FROM fam UNION ALL SELECT slice FROM dir)
SELECT names.slice, count(allrows.slice) AS rows FROM names LEFT JOIN allrows USING (slice)
GROUP BY names.slice
