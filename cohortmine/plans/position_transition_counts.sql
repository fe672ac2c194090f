-- Transitions between consecutive cohort events per step.
SELECT CAST(p AS INTEGER) AS from_position, categories[p] AS from_category,
       categories[p + 1] AS to_category, count(*) AS pairs
FROM (SELECT categories, unnest(range(1, len(categories))) AS p FROM ({build_cohort}) c) x
GROUP BY 1, 2, 3
