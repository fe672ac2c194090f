-- Every co-occurring pair of cohort sites with counts, support and lift.
WITH b AS (SELECT items FROM ({cohort_basket_items}) c),
n AS (SELECT count(*) AS n FROM b),
singles AS (SELECT unnest(items) AS site, count(*) AS n_site FROM b GROUP BY 1),
pairs AS (
    SELECT items[i] AS site_a, items[j] AS site_b, count(*) AS n_ab
    FROM (SELECT items, unnest(range(1, len(items) + 1)) AS i FROM b) x,
         LATERAL (SELECT unnest(range(i + 1, len(items) + 1)) AS j) y
    GROUP BY 1, 2
)
SELECT p.site_a, p.site_b, p.n_ab, a.n_site AS n_a, s.n_site AS n_b,
       p.n_ab::DOUBLE / (SELECT n FROM n) AS support,
       p.n_ab::DOUBLE * (SELECT n FROM n)::DOUBLE / (a.n_site::DOUBLE * s.n_site) AS lift
FROM pairs p JOIN singles a ON a.site = p.site_a JOIN singles s ON s.site = p.site_b
