-- Pairwise tagged rules summarised by the positions of antecedent and consequent.
SELECT TRY_CAST(regexp_extract(antecedent[1], '_([0-9]+)$', 1) AS INTEGER) AS from_position,
       TRY_CAST(regexp_extract(consequent[1], '_([0-9]+)$', 1) AS INTEGER) AS to_position,
       count(*) AS rules, avg(lift) AS mean_lift, max(lift) AS max_lift,
       avg(confidence) AS mean_confidence
FROM ({association_rules_tagged}) r
WHERE len(antecedent) = 1
GROUP BY 1, 2
