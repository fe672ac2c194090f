-- Cohort events per level, site and sex.
SELECT level, category, segment, count(*) AS count
FROM ({cohort_event_rows}) r GROUP BY level, category, segment
