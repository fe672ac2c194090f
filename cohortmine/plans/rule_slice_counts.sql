-- Counts of plain itemsets, rules and each directional slice.
WITH d AS (SELECT focus || '_' || side AS slice FROM ({directional_focus_rules}) x),
names AS (
    SELECT f || '_' || s AS slice
    FROM (VALUES ('Prostate'), ('Breast'), ('Lung'), ('Colon'), ('Bladder')) a(f),
         (VALUES ('antecedent'), ('consequent')) b(s)
)
SELECT 'itemsets' AS slice, (SELECT count(*) FROM ({frequent_itemsets_plain}) i) AS n
UNION ALL SELECT 'rules', (SELECT count(*) FROM ({association_rules_plain}) r)
UNION ALL SELECT names.slice, count(d.slice) FROM names LEFT JOIN d USING (slice) GROUP BY names.slice
