-- Cohort baskets of position-tagged sites.
SELECT entity_id, list_transform(categories, lambda x, i: x || '_' || CAST(i AS VARCHAR)) AS items
FROM ({build_cohort}) c
