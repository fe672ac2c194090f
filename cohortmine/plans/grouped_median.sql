-- Median age per level and site.
SELECT level, category, median FROM ({level_quantiles}) q
