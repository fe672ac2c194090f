-- Keyed events reduced to the latest delivery per (entity_id, seq); each keyless line is kept once.
WITH ev AS (
    SELECT * FROM ({registry_events_arrival}) e
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id, seq
                                 ORDER BY received_at DESC, source_path DESC, line_number DESC) AS rn
    FROM ev WHERE entity_id <> '        ' AND seq IS NOT NULL
)
SELECT entity_id, segment, measure, seq, month, year, status, code, attribute,
       source_path, line_number, received_at FROM ranked WHERE rn = 1
UNION ALL
SELECT entity_id, segment, measure, seq, month, year, status, code, attribute,
       source_path, line_number, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY source_path, line_number
                                   ORDER BY received_at DESC) AS copy
      FROM ev WHERE entity_id = '        ' OR seq IS NULL)
WHERE copy = 1
