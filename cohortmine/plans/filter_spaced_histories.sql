-- Entities of two or more events whose adjacent events are all at least 3 months apart.
SELECT entity_id, CAST(max(n) AS INTEGER) AS n_events
FROM ({ordered_events}) o
WHERE n >= 2
GROUP BY entity_id
HAVING bool_and(pos = 1 OR coalesce(abs(12 * year + month - prev_mi) >= 3, false))
