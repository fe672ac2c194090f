-- Age range, mean and known-age count per level and site.
SELECT level, category, min(measure) AS min, max(measure) AS max, avg(measure) AS mean,
       count(measure) AS count
FROM ({cohort_event_rows}) r GROUP BY level, category
