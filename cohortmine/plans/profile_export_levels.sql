-- Rows, known-age count, mean and sample deviation per level and site of the export.
SELECT level, category, count(*) AS rows, count(measure) AS count, avg(measure) AS mean,
       stddev_samp(measure) AS stddev
FROM ({unpivot_levels}) u GROUP BY level, category
