-- Plain export rules with the basket count of both sides.
SELECT r.antecedent, r.consequent, r.confidence, f.freq AS frequency
FROM ({association_rules_plain}) r
LEFT JOIN ({frequent_itemsets_plain}) f ON f.items = list_sort(r.antecedent || r.consequent)
