-- Lines and malignant lines per UTC arrival day and file group.
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
       regexp_replace(string_split(source_path, '/')[-1], '\.TXT$', '') AS file_group,
       count(*) AS lines,
       count(*) FILTER (WHERE substring(value, 224, 1) IN ('3', '4', '6')) AS malignant
FROM registry_lines
GROUP BY 1, 2
