-- Frequent itemsets of the plain baskets at the default minimum support.
SELECT items, freq FROM ({itemset_counts_plain}) c
WHERE freq >= ceil(0.000015::DOUBLE * (SELECT n FROM ({basket_count_plain}) n)::DOUBLE)
