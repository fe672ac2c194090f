-- Tagged rules at the default thresholds: antecedent, consequent, confidence.
SELECT antecedent, consequent, confidence FROM ({association_rules_tagged}) r
