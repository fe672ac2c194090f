-- Itemset and rule counts in both modes at four minimum supports.
SELECT 'plain' AS mode, t.min_support::DOUBLE AS min_support,
       CAST(ceil(t.min_support::DOUBLE * (SELECT n FROM ({basket_count_plain}) n)::DOUBLE) AS BIGINT) AS min_count,
       (SELECT count(*) FROM ({itemset_counts_plain}) c
        WHERE c.freq >= ceil(t.min_support::DOUBLE * (SELECT n FROM ({basket_count_plain}) n)::DOUBLE)) AS itemsets,
       (SELECT count(*) FROM ({all_rules_plain}) r
        WHERE r.confidence >= 0.001
          AND r.frequency >= ceil(t.min_support::DOUBLE * (SELECT n FROM ({basket_count_plain}) n)::DOUBLE)) AS rules
FROM (VALUES (0.000015), (0.0001), (0.002), (0.01)) t(min_support)
UNION ALL
SELECT 'tagged' AS mode, t.min_support::DOUBLE AS min_support,
       CAST(ceil(t.min_support::DOUBLE * (SELECT n FROM ({basket_count_tagged}) n)::DOUBLE) AS BIGINT) AS min_count,
       (SELECT count(*) FROM ({itemset_counts_tagged}) c
        WHERE c.freq >= ceil(t.min_support::DOUBLE * (SELECT n FROM ({basket_count_tagged}) n)::DOUBLE)) AS itemsets,
       (SELECT count(*) FROM ({all_rules_tagged}) r
        WHERE r.confidence >= 0.001
          AND r.frequency >= ceil(t.min_support::DOUBLE * (SELECT n FROM ({basket_count_tagged}) n)::DOUBLE)) AS rules
FROM (VALUES (0.000015), (0.0001), (0.002), (0.01)) t(min_support)
