-- The 100 hotels with the lowest ids.
SELECT NULL::VARCHAR AS msg_key, * FROM hotels ORDER BY id LIMIT 100
