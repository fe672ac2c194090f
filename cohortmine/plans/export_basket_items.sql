-- Plain baskets of the wide export (one per row).
SELECT items FROM ({distinct_baskets}) b
