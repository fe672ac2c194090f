-- Tagged rules naming a focus site at positions 1-4, once per matching tag.
SELECT regexp_extract(item, '^(.*)_([1-4])$', 1) AS focus,
       CAST(regexp_extract(item, '^(.*)_([1-4])$', 2) AS INTEGER) AS position,
       antecedent, consequent, confidence
FROM (SELECT *, unnest(antecedent || consequent) AS item FROM ({association_rules_tagged}) r) x
WHERE regexp_full_match(item, '(Breast|Prostate|Lung|Colon|Lymphoma)_[1-4]')
