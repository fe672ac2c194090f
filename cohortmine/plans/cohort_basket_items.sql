-- Plain baskets of the cohort (one per entity) with the entity and its segment.
SELECT entity_id, segment, list_sort(list_distinct(categories)) AS items FROM ({build_cohort}) c
