-- Cohort size by length for each minimum gap from 0 to 12 months.
WITH eligible AS (
    SELECT entity_id, max(n) AS n,
           min(CASE WHEN pos > 1 THEN abs(12 * year + month - prev_mi) END) AS smallest
    FROM ({ordered_events}) o
    GROUP BY entity_id
    HAVING max(n) BETWEEN 2 AND 4
       AND bool_and(seq IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
                    AND (pos = 1 OR coalesce(seq > prev_seq, false)))
)
SELECT CAST(g.g AS INTEGER) AS min_gap_months,
       count(e.entity_id) AS entities,
       count(e.entity_id) FILTER (WHERE e.n = 2) AS len_2,
       count(e.entity_id) FILTER (WHERE e.n = 3) AS len_3,
       count(e.entity_id) FILTER (WHERE e.n = 4) AS len_4
FROM range(0, 13) g(g) LEFT JOIN eligible e ON e.smallest >= g.g
GROUP BY g.g
