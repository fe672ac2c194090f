-- Higher-order plain rules naming a focus site, once per focus site.
SELECT r.*, f.focus
FROM ({rules_with_frequency_plain}) r
JOIN (VALUES ('Prostate'), ('Breast'), ('Lung'), ('Colon'), ('Bladder')) f(focus)
  ON list_contains(r.antecedent || r.consequent, f.focus)
WHERE len(r.antecedent) >= 2
