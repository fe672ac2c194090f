-- Plain cohort rules mined separately per ten-year band of the first age.
WITH baskets AS (
    SELECT CAST(floor(nullif(measures[1], 999) / 10) * 10 AS INTEGER) AS age_band,
           list_sort(list_distinct(categories)) AS items
    FROM ({build_cohort}) c
), n AS (SELECT age_band, count(*) AS n FROM baskets GROUP BY age_band),
masks AS (SELECT age_band, items, unnest(range(1, (1 << len(items)))) AS m FROM baskets),
counts AS (
    SELECT age_band, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items, count(*) AS freq
    FROM masks GROUP BY 1, 2
), frequent AS (
    SELECT c.* FROM counts c JOIN n ON c.age_band IS NOT DISTINCT FROM n.age_band
    WHERE c.freq >= ceil(0.000015::DOUBLE * n.n::DOUBLE)
), cand AS (
    SELECT age_band, items AS full_set, freq, unnest(items) AS c FROM frequent WHERE len(items) >= 2
)
SELECT list_filter(r.full_set, lambda x: x <> r.c) AS antecedent, [r.c] AS consequent,
       r.freq::DOUBLE / a.freq AS confidence, r.freq AS frequency, r.age_band
FROM cand r JOIN frequent a
  ON a.age_band IS NOT DISTINCT FROM r.age_band AND a.items = list_filter(r.full_set, lambda x: x <> r.c)
WHERE r.freq::DOUBLE / a.freq >= 0.001
