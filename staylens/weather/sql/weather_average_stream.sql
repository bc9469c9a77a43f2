-- The published means with their message key.
-- uses: warm_feed_means
SELECT geoHash AS msg_key, geoHash, weatherDate, averageTemperature FROM warm_feed_means
