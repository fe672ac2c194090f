-- Rows, count, range, mean, median and sample deviation of age per level and site.
SELECT s.level, s.category, s.rows, s.count, s.min, s.max, s.mean, q.median, s.stddev
FROM (SELECT level, category, count(*) AS rows, count(measure) AS count,
             min(measure) AS min, max(measure) AS max, avg(measure) AS mean,
             stddev_samp(measure) AS stddev
      FROM ({cohort_event_rows}) r GROUP BY level, category) s
JOIN ({level_quantiles}) q USING (level, category)
