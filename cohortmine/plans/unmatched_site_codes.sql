-- Malignant events whose code has no labelled lookup row, per code.
SELECT e.code, count(*) AS lines, count(DISTINCT e.entity_id) AS entities
FROM ({registry_events}) e
WHERE e.status IN ('3', '4', '6')
  AND NOT EXISTS (SELECT 1 FROM site_codes s WHERE s.code = e.code AND s.description IS NOT NULL)
GROUP BY e.code
