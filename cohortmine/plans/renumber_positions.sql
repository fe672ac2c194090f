-- Cohort events with positions 1..n in seq order.
SELECT o.entity_id, CAST(o.pos AS INTEGER) AS position, o.seq, o.category, o.measure
FROM ({ordered_events}) o
WHERE o.entity_id IN (SELECT entity_id FROM ({build_cohort}) c)
