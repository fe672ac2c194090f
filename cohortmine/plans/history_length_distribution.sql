-- Entities per number of coded events, flagging the blank id's group.
SELECT n_events, count(*) AS entities, bool_or(entity_id = '        ') AS blank_id
FROM (SELECT entity_id, CAST(count(*) AS INTEGER) AS n_events
      FROM ({coded_events}) c GROUP BY entity_id) x
GROUP BY n_events
