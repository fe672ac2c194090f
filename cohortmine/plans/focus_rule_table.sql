-- Directional pairwise slices and higher-order focus rules in one table.
SELECT * FROM ({directional_focus_rules}) d
UNION ALL
SELECT antecedent, consequent, confidence, frequency, focus, 'higher' AS side
FROM ({higher_order_focus_rules}) h
