-- Tumours of the wide export per level, site and sex.
SELECT level, category, segment, count(*) AS count
FROM ({unpivot_levels}) u GROUP BY level, category, segment
