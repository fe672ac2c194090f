-- Rows surviving each stage from raw lines to the cohort.
WITH cohort AS (SELECT * FROM ({build_cohort}) c),
ev AS (SELECT * FROM ({registry_events}) e),
coded AS (SELECT * FROM ({coded_events}) c),
lens AS (SELECT entity_id, count(*) AS n FROM coded GROUP BY entity_id)
SELECT 'lines' AS stage, (SELECT count(*) FROM registry_lines) AS n
UNION ALL SELECT 'keyed', (SELECT count(*) FROM ev)
UNION ALL SELECT 'malignant', (SELECT count(*) FROM ev WHERE status IN ('3', '4', '6'))
UNION ALL SELECT 'events', (SELECT count(*) FROM coded)
UNION ALL SELECT 'entities', (SELECT count(*) FROM lens)
UNION ALL SELECT 'length_ok', (SELECT count(*) FROM lens WHERE n BETWEEN 2 AND 4)
UNION ALL SELECT 'cohort', (SELECT count(*) FROM cohort)
UNION ALL SELECT 'cohort_len_2', (SELECT count(*) FROM cohort WHERE n_events = 2)
UNION ALL SELECT 'cohort_len_3', (SELECT count(*) FROM cohort WHERE n_events = 3)
UNION ALL SELECT 'cohort_len_4', (SELECT count(*) FROM cohort WHERE n_events = 4)
