-- Export baskets per number of distinct sites.
SELECT Size, count(*) AS baskets FROM ({distinct_baskets}) b GROUP BY Size
