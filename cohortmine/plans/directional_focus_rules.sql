-- Pairwise plain rules with a focus site as antecedent or consequent.
SELECT r.*, r.antecedent[1] AS focus, 'antecedent' AS side
FROM ({rules_with_frequency_plain}) r
WHERE len(r.antecedent) = 1 AND r.antecedent[1] IN ('Prostate', 'Breast', 'Lung', 'Colon', 'Bladder')
UNION ALL
SELECT r.*, r.consequent[1] AS focus, 'consequent' AS side
FROM ({rules_with_frequency_plain}) r
WHERE len(r.antecedent) = 1 AND r.consequent[1] IN ('Prostate', 'Breast', 'Lung', 'Colon', 'Bladder')
