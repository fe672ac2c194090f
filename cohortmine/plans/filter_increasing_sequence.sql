-- Entities of two or more events whose seq rises strictly with no NULL.
SELECT entity_id, CAST(max(n) AS INTEGER) AS n_events
FROM ({ordered_events}) o
WHERE n >= 2
GROUP BY entity_id
HAVING bool_and(seq IS NOT NULL AND (pos = 1 OR coalesce(seq > prev_seq, false)))
