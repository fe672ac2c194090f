-- Order-free rules over the cohort's distinct-category baskets, by enumerating
-- every subset of each basket with a bit mask.
WITH baskets AS (
    SELECT list_sort(list_distinct(categories)) AS items FROM ({build_cohort}) c
), n AS (
    SELECT count(*) AS n FROM baskets
), masks AS (
    SELECT items, unnest(range(1, (1 << len(items)))) AS m FROM baskets
), subsets AS (
    SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS s FROM masks
), freq AS (
    SELECT s AS items, count(*) AS freq FROM subsets GROUP BY s
    HAVING count(*) >= ceil(0.000015::DOUBLE * (SELECT n FROM n)::DOUBLE)
), cand AS (
    SELECT items AS full_set, freq, unnest(items) AS c FROM freq WHERE len(items) >= 2
)
SELECT list_filter(r.full_set, lambda x: x <> r.c) AS antecedent,
       [r.c] AS consequent,
       r.freq::DOUBLE / a.freq AS confidence,
       r.freq AS frequency
FROM cand r JOIN freq a ON a.items = list_filter(r.full_set, lambda x: x <> r.c)
WHERE r.freq::DOUBLE / a.freq >= 0.001
