-- Coded events with their 1-based position in history order, the history length
-- and the previous event's seq and month index.
SELECT *,
       row_number() OVER w AS pos,
       count(*) OVER (PARTITION BY entity_id) AS n,
       lag(seq) OVER w AS prev_seq,
       lag(12 * year + month) OVER w AS prev_mi
FROM ({coded_events}) c
WINDOW w AS (PARTITION BY entity_id
             ORDER BY seq NULLS FIRST, year NULLS FIRST, month NULLS FIRST,
                      category NULLS FIRST, measure NULLS FIRST, segment NULLS FIRST)
