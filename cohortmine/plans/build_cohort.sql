-- Cohort: entities with 2-4 coded malignant events, strictly rising seq and
-- adjacent diagnoses at least 3 months apart (absolute), written with lag and bool_and.
WITH ordered AS (
    SELECT *,
           row_number() OVER w AS pos,
           count(*) OVER (PARTITION BY entity_id) AS n,
           lag(seq) OVER w AS prev_seq,
           lag(12 * year + month) OVER w AS prev_mi
    FROM ({coded_events}) c
    WINDOW w AS (PARTITION BY entity_id
                 ORDER BY seq NULLS FIRST, year NULLS FIRST, month NULLS FIRST,
                          category NULLS FIRST, measure NULLS FIRST, segment NULLS FIRST)
), checked AS (
    SELECT entity_id,
           bool_and(seq IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
                    AND (pos = 1 OR (coalesce(seq > prev_seq, false)
                                     AND coalesce(abs(12 * year + month - prev_mi) >= 3, false)))) AS ok
    FROM ordered
    GROUP BY entity_id
)
SELECT o.entity_id,
       max(CASE WHEN o.pos = 1 THEN o.segment END) AS segment,
       CAST(max(o.n) AS INTEGER) AS n_events,
       list(o.category ORDER BY o.pos) AS categories,
       list(o.measure ORDER BY o.pos) AS measures
FROM ordered o JOIN checked k USING (entity_id)
WHERE k.ok AND o.n BETWEEN 2 AND 4
GROUP BY o.entity_id
