-- Tagged baskets of the cohort (one per entity).
SELECT items FROM ({tag_positions}) t
