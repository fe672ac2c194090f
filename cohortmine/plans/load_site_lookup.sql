-- The site lookup, every row as stored.
SELECT CAST(code AS INTEGER) AS code, description FROM site_codes
