-- Per entity of two or more coded events: adjacent pairs by spacing outcome.
SELECT entity_id, CAST(max(n) AS INTEGER) AS n_events, max(n) - 1 AS pairs,
       count(*) FILTER (WHERE pos > 1 AND abs(12 * year + month - prev_mi) >= 3) AS spaced_pairs,
       count(*) FILTER (WHERE pos > 1 AND abs(12 * year + month - prev_mi) < 3) AS unspaced_pairs,
       count(*) FILTER (WHERE pos > 1 AND (12 * year + month IS NULL OR prev_mi IS NULL)) AS null_pairs
FROM ({ordered_events}) o
WHERE n >= 2
GROUP BY entity_id
