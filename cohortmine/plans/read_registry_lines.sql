-- Every registry line as stored.
SELECT value, source_path, line_number FROM registry_lines
