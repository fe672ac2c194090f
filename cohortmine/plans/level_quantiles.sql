-- Exact median and 95th percentile per level and site: the k-th smallest known age
-- with k = ceil(q * n).
WITH ranked AS (
    SELECT level, category, measure,
           row_number() OVER (PARTITION BY level, category ORDER BY measure) AS rk,
           count(*) OVER (PARTITION BY level, category) AS n
    FROM ({cohort_event_rows}) r WHERE measure IS NOT NULL
), groups AS (
    SELECT DISTINCT level, category FROM ({cohort_event_rows}) r
)
SELECT g.level, g.category,
       max(k.measure) FILTER (WHERE k.rk = CAST(ceil(0.5::DOUBLE * k.n) AS BIGINT)) AS median,
       max(k.measure) FILTER (WHERE k.rk = CAST(ceil(0.95::DOUBLE * k.n) AS BIGINT)) AS quantile
FROM groups g LEFT JOIN ranked k ON k.level = g.level AND k.category = g.category
GROUP BY g.level, g.category
