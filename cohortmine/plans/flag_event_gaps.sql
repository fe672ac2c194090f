-- One spacing flag per adjacent pair of each history of two or more events.
SELECT entity_id, list(abs(12 * year + month - prev_mi) >= 3 ORDER BY pos) AS flags
FROM ({ordered_events}) o
WHERE n >= 2 AND pos >= 2
GROUP BY entity_id
