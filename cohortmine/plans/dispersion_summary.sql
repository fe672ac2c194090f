-- Mean, known-age count and sample deviation per level and site.
SELECT level, category, avg(measure) AS mean, count(measure) AS count,
       stddev_samp(measure) AS stddev
FROM ({cohort_event_rows}) r GROUP BY level, category
