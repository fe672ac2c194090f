-- Exact quartiles of age per site over all coded malignant events (k-th smallest, k = ceil(q n)).
WITH ranked AS (
    SELECT category, measure,
           row_number() OVER (PARTITION BY category ORDER BY measure) AS rk,
           count(*) OVER (PARTITION BY category) AS n
    FROM ({coded_events}) c WHERE measure IS NOT NULL
), groups AS (
    SELECT category, count(*) AS rows FROM ({coded_events}) c GROUP BY category
)
SELECT g.category, g.rows,
       max(k.measure) FILTER (WHERE k.rk = CAST(ceil(0.25::DOUBLE * k.n) AS BIGINT)) AS q25,
       max(k.measure) FILTER (WHERE k.rk = CAST(ceil(0.5::DOUBLE * k.n) AS BIGINT)) AS q50,
       max(k.measure) FILTER (WHERE k.rk = CAST(ceil(0.75::DOUBLE * k.n) AS BIGINT)) AS q75
FROM groups g LEFT JOIN ranked k USING (category)
GROUP BY g.category, g.rows
