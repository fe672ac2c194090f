-- Every single-consequent rule of the plain itemsets, before thresholds.
WITH counts AS (SELECT * FROM ({itemset_counts_plain}) c),
cand AS (SELECT items AS full_set, freq, unnest(items) AS c FROM counts WHERE len(items) >= 2)
SELECT list_filter(r.full_set, lambda x: x <> r.c) AS antecedent, [r.c] AS consequent,
       r.freq::DOUBLE / a.freq AS confidence, r.freq AS frequency, s.freq AS consequent_freq
FROM cand r
JOIN counts a ON a.items = list_filter(r.full_set, lambda x: x <> r.c)
JOIN counts s ON s.items = [r.c]
