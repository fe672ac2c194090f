-- Months between consecutive cohort diagnoses per step.
SELECT CAST(pos - 1 AS INTEGER) AS from_position, count(*) AS pairs,
       count(*) FILTER (WHERE 12 * year + month - prev_mi < 0) AS backward,
       CAST(min(abs(12 * year + month - prev_mi)) AS INTEGER) AS min_gap,
       CAST(max(abs(12 * year + month - prev_mi)) AS INTEGER) AS max_gap,
       avg(abs(12 * year + month - prev_mi)) AS mean_gap
FROM ({ordered_events}) o
WHERE pos >= 2 AND entity_id IN (SELECT entity_id FROM ({build_cohort}) c)
GROUP BY pos
