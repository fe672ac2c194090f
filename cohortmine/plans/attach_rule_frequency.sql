-- Plain rules with the count of baskets holding both sides.
SELECT * FROM ({rules_with_frequency_plain}) r
