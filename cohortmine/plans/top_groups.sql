-- The 150 largest site-and-sex groups of each level.
SELECT level, CAST(rank AS INTEGER) AS rank, category, segment, count FROM (
    SELECT *, row_number() OVER (PARTITION BY level ORDER BY count DESC, category, segment) AS rank
    FROM ({count_by_segment}) c) x
WHERE rank <= 150
