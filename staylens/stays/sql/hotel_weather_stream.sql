-- Every hotel message with every published mean of its cell.
-- uses: hotel_messages, warm_feed_means
SELECT geoHash, name, country, city, address, id AS idPk, weatherDate, averageTemperature
FROM hotel_messages JOIN warm_feed_means USING (geoHash)
