-- The hotel topic as typed columns.
-- uses: hotel_messages
SELECT msg_partition, msg_offset, status, id, name, country, city, address, geoHash
FROM hotel_messages
