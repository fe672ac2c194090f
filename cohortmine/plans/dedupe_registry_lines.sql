-- One row per distinct line text: its first received copy and its number of copies.
SELECT value,
       arg_min(source_path, (received_at, source_path, line_number)) AS source_path,
       arg_min(line_number, (received_at, source_path, line_number)) AS line_number,
       min(received_at) AS received_at,
       count(*) AS copies
FROM registry_lines
GROUP BY value
