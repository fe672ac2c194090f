-- The first 1363 tagged itemsets in list order.
SELECT CAST(rank AS INTEGER) AS rank, items, freq FROM (
    SELECT *, row_number() OVER (ORDER BY items) AS rank FROM ({frequent_itemsets_tagged}) f) x
WHERE rank <= 1363
