-- Number of plain baskets.
SELECT count(*) AS n FROM ({export_basket_items}) b WHERE items IS NOT NULL
