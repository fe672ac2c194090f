-- Labels with later repeats of an earlier label blanked out.
SELECT Patient_ID,
       list_transform(labels, lambda x, i:
           CASE WHEN x IS NOT NULL AND NOT list_contains(labels[1:i - 1], x) THEN x END) AS items
FROM ({export_labels}) l
