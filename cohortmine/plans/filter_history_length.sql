-- Entities with two to four coded events.
SELECT entity_id, CAST(count(*) AS INTEGER) AS n_events
FROM ({coded_events}) c GROUP BY entity_id HAVING count(*) BETWEEN 2 AND 4
