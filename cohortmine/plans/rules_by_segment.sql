-- Plain cohort rules mined separately per segment.
WITH baskets AS (SELECT segment, items FROM ({cohort_basket_items}) b),
n AS (SELECT segment, count(*) AS n FROM baskets GROUP BY segment),
masks AS (SELECT segment, items, unnest(range(1, (1 << len(items)))) AS m FROM baskets),
counts AS (
    SELECT segment, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items, count(*) AS freq
    FROM masks GROUP BY 1, 2
), frequent AS (
    SELECT c.* FROM counts c JOIN n USING (segment)
    WHERE c.freq >= ceil(0.000015::DOUBLE * n.n::DOUBLE)
), cand AS (
    SELECT segment, items AS full_set, freq, unnest(items) AS c FROM frequent WHERE len(items) >= 2
)
SELECT list_filter(r.full_set, lambda x: x <> r.c) AS antecedent, [r.c] AS consequent,
       r.freq::DOUBLE / a.freq AS confidence, r.freq AS frequency, r.segment
FROM cand r JOIN frequent a
  ON a.segment = r.segment AND a.items = list_filter(r.full_set, lambda x: x <> r.c)
WHERE r.freq::DOUBLE / a.freq >= 0.001
