-- 95th percentile of age per level and site.
SELECT level, category, quantile FROM ({level_quantiles}) q
