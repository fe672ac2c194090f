-- Diagnosis date of every keyed event as year + month / 12.
SELECT source_path, line_number, entity_id, year::DOUBLE + month::DOUBLE / 12.0 AS date
FROM ({registry_events}) e
