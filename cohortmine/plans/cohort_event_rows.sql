-- One row per cohort event with its position and level (positions 3 and 4 pooled).
SELECT entity_id, segment, CAST(p AS INTEGER) AS position, CAST(least(p, 3) AS INTEGER) AS level,
       categories[p] AS category, measures[p] AS measure
FROM (SELECT *, unnest(range(1, n_events + 1)) AS p FROM ({build_cohort}) c) x
