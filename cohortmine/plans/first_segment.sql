-- Segment of each entity's first event in history order.
SELECT entity_id, segment FROM ({ordered_events}) o WHERE pos = 1
