-- Ordered site sequences contained in enough cohort histories (each entity once).
WITH h AS (SELECT entity_id, categories FROM ({build_cohort}) c),
n AS (SELECT count(*) AS n FROM h),
subs AS (
    SELECT DISTINCT entity_id,
           list_filter(categories, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS pattern
    FROM (SELECT entity_id, categories, unnest(range(1, (1 << len(categories)))) AS m FROM h) x
)
SELECT pattern, count(*) AS freq FROM subs GROUP BY pattern
HAVING count(*) >= ceil(0.000015::DOUBLE * (SELECT n FROM n)::DOUBLE)
