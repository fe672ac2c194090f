-- Number of tagged baskets.
SELECT count(*) AS n FROM ({tagged_basket_items}) b WHERE items IS NOT NULL
