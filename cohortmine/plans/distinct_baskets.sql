-- One sorted basket of distinct labels per export row, with its size.
SELECT Patient_ID, items, CAST(len(items) AS INTEGER) AS Size
FROM (SELECT Patient_ID, list_sort(list_distinct(list_filter(labels, lambda x: x IS NOT NULL))) AS items
      FROM ({export_labels}) l) b
