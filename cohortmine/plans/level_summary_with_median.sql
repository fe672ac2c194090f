-- Range, mean, known-age count and median per level and site.
SELECT s.level, s.category, s.min, s.max, s.mean, s.count, q.median
FROM ({range_summary}) s JOIN ({level_quantiles}) q USING (level, category)
