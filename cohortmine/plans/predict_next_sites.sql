-- Consequents of flagship rules that apply to each cohort basket and are not in it.
WITH b AS (SELECT entity_id, items FROM ({cohort_basket_items}) c),
r AS (SELECT antecedent, consequent[1] AS c FROM ({cohort_plain_rules}) x)
SELECT b.entity_id, b.items,
       coalesce(list_sort(list_distinct(list(r.c) FILTER (WHERE r.c IS NOT NULL))), []::VARCHAR[]) AS predicted
FROM b LEFT JOIN r ON list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.c)
GROUP BY b.entity_id, b.items
