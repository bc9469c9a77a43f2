-- Every usable hotel message with its cell's means of the following 30 days, if any.
-- uses: hotel_messages, warm_feed_means
SELECT msg_partition, msg_offset, id AS idPk, hotel.geoHash, weatherDate, averageTemperature
FROM hotel_messages AS hotel
LEFT JOIN warm_feed_means AS means
    ON means.geoHash = hotel.geoHash
    AND on_day::TIMESTAMP >= sent_at
    AND on_day::TIMESTAMP < sent_at + INTERVAL 30 DAY
WHERE status = 'ok'
