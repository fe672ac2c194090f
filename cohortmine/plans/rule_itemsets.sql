-- Plain rules with the sorted union of both sides.
SELECT antecedent, consequent, list_sort(antecedent || consequent) AS items
FROM ({association_rules_plain}) r
