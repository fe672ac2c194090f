-- Rules of the plain baskets at the default thresholds, with support and lift.
WITH n AS (SELECT n FROM ({basket_count_plain}) n)
SELECT antecedent, consequent, confidence,
       frequency::DOUBLE / (SELECT n FROM n)::DOUBLE AS support,
       confidence * (SELECT n FROM n)::DOUBLE / consequent_freq AS lift
FROM ({all_rules_plain}) r
WHERE frequency >= ceil(0.000015::DOUBLE * (SELECT n FROM n)::DOUBLE) AND confidence >= 0.001
