-- Basket count of every itemset of the plain baskets, by bit-mask subset enumeration.
WITH baskets AS (
    SELECT list_sort(list_distinct(items)) AS items FROM ({export_basket_items}) b WHERE items IS NOT NULL
), masks AS (
    SELECT items, unnest(range(1, (1 << len(items)))) AS m FROM baskets
)
SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items, count(*) AS freq
FROM masks GROUP BY 1
