-- Typed events of every registry line with a full 8-character key.
SELECT entity_id, segment, measure, seq, month, year, status, code, attribute,
       source_path, line_number
FROM ({registry_events_arrival}) e
