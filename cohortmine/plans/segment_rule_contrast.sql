-- Plain cohort rules mined for sex 1 and for sex 2, side by side.
SELECT coalesce(a.antecedent, b.antecedent) AS antecedent,
       coalesce(a.consequent, b.consequent) AS consequent, '1' AS segment_a, '2' AS segment_b,
       a.confidence AS confidence_a, b.confidence AS confidence_b,
       a.frequency AS frequency_a, b.frequency AS frequency_b,
       a.confidence - b.confidence AS difference
FROM (SELECT * FROM ({rules_by_segment}) WHERE segment = '1') a
FULL JOIN (SELECT * FROM ({rules_by_segment}) WHERE segment = '2') b
  ON a.antecedent = b.antecedent AND a.consequent = b.consequent
