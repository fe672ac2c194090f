-- Every non-NULL level cell with its label stripped of a trailing tag.
SELECT Patient_ID, CAST(position AS INTEGER) AS level, raw,
       regexp_replace(raw, '_[0-9]+$', '') AS label
FROM ({export_cells}) c
