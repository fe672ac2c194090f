-- Plain cohort rules per release cut-off, compared with the previous cut-off.
WITH baskets AS (
    SELECT release, list_sort(list_distinct(categories)) AS items FROM ({release_cohorts}) c
), n AS (SELECT release, count(*) AS n FROM baskets GROUP BY release),
masks AS (SELECT release, items, unnest(range(1, (1 << len(items)))) AS m FROM baskets),
counts AS (
    SELECT release, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items, count(*) AS freq
    FROM masks GROUP BY 1, 2
), frequent AS (
    SELECT c.* FROM counts c JOIN n USING (release)
    WHERE c.freq >= ceil(0.000015::DOUBLE * n.n::DOUBLE)
), cand AS (
    SELECT release, items AS full_set, freq, unnest(items) AS c FROM frequent WHERE len(items) >= 2
), rules AS (
    SELECT r.release, list_filter(r.full_set, lambda x: x <> r.c) AS antecedent, [r.c] AS consequent,
           r.freq::DOUBLE / a.freq AS confidence, r.freq AS frequency
    FROM cand r JOIN frequent a
      ON a.release = r.release AND a.items = list_filter(r.full_set, lambda x: x <> r.c)
    WHERE r.freq::DOUBLE / a.freq >= 0.001
), last AS (SELECT max(release) AS hi FROM n)
SELECT CAST(coalesce(cur.release, prev.release + 1) AS INTEGER) AS release,
       coalesce(cur.antecedent, prev.antecedent) AS antecedent,
       coalesce(cur.consequent, prev.consequent) AS consequent,
       CASE WHEN cur.release IS NULL THEN 'vanished'
            WHEN prev.release IS NULL THEN 'appeared' ELSE 'kept' END AS status,
       cur.confidence, cur.frequency, prev.confidence AS previous_confidence
FROM rules cur
FULL OUTER JOIN rules prev
  ON prev.release + 1 = cur.release AND prev.antecedent = cur.antecedent
 AND prev.consequent = cur.consequent
WHERE coalesce(cur.release, prev.release + 1) <= (SELECT hi FROM last)
