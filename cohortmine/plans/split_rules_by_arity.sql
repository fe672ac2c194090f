-- Plain rules labelled pairwise or higher.
SELECT *, CASE WHEN len(antecedent) = 1 THEN 'pairwise' ELSE 'higher' END AS kind
FROM ({rules_with_frequency_plain}) r
