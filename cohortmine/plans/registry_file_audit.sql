-- Per file: counts of lines, repeats, malformed and blank-id lines, BOM and arrival span.
SELECT source_path,
       count(*) AS lines,
       count(DISTINCT line_number) AS distinct_lines,
       count(*) FILTER (WHERE length(value) = 0) AS empty,
       count(*) FILTER (WHERE length(value) BETWEEN 1 AND 233) AS short,
       count(*) FILTER (WHERE length(value) > 240) AS long,
       count(*) FILTER (WHERE substring(value, 1, 8) = '        ') AS blank_id,
       coalesce(bool_or(line_number = 1 AND starts_with(value, chr(65279))), false) AS bom,
       min(received_at) AS first_received,
       max(received_at) AS last_received
FROM registry_lines
GROUP BY source_path
