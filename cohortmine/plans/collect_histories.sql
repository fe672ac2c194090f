-- Every entity's coded events as parallel lists in history order.
SELECT entity_id, CAST(count(*) AS INTEGER) AS n_events,
       list(seq ORDER BY pos) AS seqs, list(category ORDER BY pos) AS categories,
       list(measure ORDER BY pos) AS measures, list(month ORDER BY pos) AS months,
       list(year ORDER BY pos) AS years, list(segment ORDER BY pos) AS segments
FROM ({ordered_events}) o
GROUP BY entity_id
