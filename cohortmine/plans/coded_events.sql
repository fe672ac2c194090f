-- Malignant events joined to the site lookup; one row per matching labelled lookup row.
SELECT e.entity_id, e.segment, e.measure, e.seq, e.month, e.year, e.status,
       s.description AS category, e.source_path, e.line_number
FROM ({registry_events}) e
JOIN site_codes s ON e.code = s.code
WHERE e.status IN ('3', '4', '6') AND s.description IS NOT NULL
