-- Months between consecutive cohort diagnoses per (from site, to site) pair.
WITH pairs AS (
    SELECT o.entity_id, lag(o.category) OVER w AS from_category, o.category AS to_category,
           12 * o.year + o.month - lag(12 * o.year + o.month) OVER w AS gap, o.pos
    FROM ({ordered_events}) o
    WHERE o.entity_id IN (SELECT entity_id FROM ({build_cohort}) c)
    WINDOW w AS (PARTITION BY o.entity_id ORDER BY o.pos)
)
SELECT from_category, to_category, count(*) AS pairs,
       count(*) FILTER (WHERE gap < 0) AS backward,
       CAST(min(abs(gap)) AS INTEGER) AS min_gap, CAST(max(abs(gap)) AS INTEGER) AS max_gap,
       avg(abs(gap)) AS mean_gap
FROM pairs WHERE pos >= 2
GROUP BY from_category, to_category
