-- Decoded records whose key has exactly eight characters.
SELECT * FROM ({decoded_lines}) d WHERE length(entity_id) = 8
