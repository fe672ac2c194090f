-- Cohort over the lines of releases up to R, for every release R, with patients joining
-- and leaving between consecutive releases.
WITH ev AS (
    SELECT *, CAST(regexp_extract(source_path, 'release_([0-9]+)/', 1) AS INTEGER) AS rel
    FROM ({coded_events}) c
), cuts AS (
    SELECT r AS release FROM range((SELECT min(rel) FROM ev), (SELECT max(rel) FROM ev) + 1) t(r)
), ordered AS (
    SELECT k.release, e.*,
           row_number() OVER w AS pos,
           count(*) OVER (PARTITION BY k.release, e.entity_id) AS n,
           lag(e.seq) OVER w AS prev_seq,
           lag(12 * e.year + e.month) OVER w AS prev_mi
    FROM ev e JOIN cuts k ON e.rel <= k.release
    WINDOW w AS (PARTITION BY k.release, e.entity_id
                 ORDER BY e.seq NULLS FIRST, e.year NULLS FIRST, e.month NULLS FIRST,
                          e.category NULLS FIRST, e.measure NULLS FIRST, e.segment NULLS FIRST)
), cohort AS (
    SELECT release, entity_id, max(n) AS n
    FROM ordered
    GROUP BY release, entity_id
    HAVING max(n) BETWEEN 2 AND 4
       AND bool_and(seq IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
                    AND (pos = 1 OR (coalesce(seq > prev_seq, false)
                                     AND coalesce(abs(12 * year + month - prev_mi) >= 3, false))))
)
SELECT CAST(k.release AS INTEGER) AS release,
       (SELECT count(*) FROM cohort c WHERE c.release = k.release) AS entities,
       (SELECT count(*) FROM cohort c WHERE c.release = k.release AND c.n = 2) AS len_2,
       (SELECT count(*) FROM cohort c WHERE c.release = k.release AND c.n = 3) AS len_3,
       (SELECT count(*) FROM cohort c WHERE c.release = k.release AND c.n = 4) AS len_4,
       (SELECT count(*) FROM cohort c WHERE c.release = k.release
          AND c.entity_id NOT IN (SELECT p.entity_id FROM cohort p WHERE p.release = k.release - 1)) AS joined,
       (SELECT count(*) FROM cohort p WHERE p.release = k.release - 1
          AND p.entity_id NOT IN (SELECT c.entity_id FROM cohort c WHERE c.release = k.release)) AS "left"
FROM cuts k
