-- Keyed decoded records whose status is exactly 3, 4 or 6.
SELECT * FROM ({filter_key_length}) d WHERE status IN ('3', '4', '6')
