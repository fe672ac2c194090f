-- Wide export to one row per patient and level, levels 3 and 4 pooled, tags stripped.
SELECT Patient_ID, CAST(least(position, 3) AS INTEGER) AS level,
       regexp_replace(raw, '_[0-9]+$', '') AS category, measure, Sex AS segment
FROM ({export_cells}) c
