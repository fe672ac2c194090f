-- First four events of each history in numbered columns.
SELECT entity_id,
       max(seq) FILTER (WHERE pos = 1) AS Seq_1, max(month) FILTER (WHERE pos = 1) AS Month_1,
       max(year) FILTER (WHERE pos = 1) AS Year_1, max(category) FILTER (WHERE pos = 1) AS Level_1,
       max(measure) FILTER (WHERE pos = 1) AS Age_1,
       max(seq) FILTER (WHERE pos = 2) AS Seq_2, max(month) FILTER (WHERE pos = 2) AS Month_2,
       max(year) FILTER (WHERE pos = 2) AS Year_2, max(category) FILTER (WHERE pos = 2) AS Level_2,
       max(measure) FILTER (WHERE pos = 2) AS Age_2,
       max(seq) FILTER (WHERE pos = 3) AS Seq_3, max(month) FILTER (WHERE pos = 3) AS Month_3,
       max(year) FILTER (WHERE pos = 3) AS Year_3, max(category) FILTER (WHERE pos = 3) AS Level_3,
       max(measure) FILTER (WHERE pos = 3) AS Age_3,
       max(seq) FILTER (WHERE pos = 4) AS Seq_4, max(month) FILTER (WHERE pos = 4) AS Month_4,
       max(year) FILTER (WHERE pos = 4) AS Year_4, max(category) FILTER (WHERE pos = 4) AS Level_4,
       max(measure) FILTER (WHERE pos = 4) AS Age_4
FROM ({ordered_events}) o
GROUP BY entity_id
