-- Frequent itemsets of the tagged baskets at the default minimum support.
SELECT items, freq FROM ({itemset_counts_tagged}) c
WHERE freq >= ceil(0.000015::DOUBLE * (SELECT n FROM ({basket_count_tagged}) n)::DOUBLE)
