-- Tagged rules with antecedent items and consequent as scalar columns.
SELECT antecedent, consequent, confidence,
       list_sort(antecedent)[1] AS ant_1, list_sort(antecedent)[2] AS ant_2,
       list_sort(antecedent)[3] AS ant_3, consequent[1] AS con
FROM ({association_rules_tagged}) r
