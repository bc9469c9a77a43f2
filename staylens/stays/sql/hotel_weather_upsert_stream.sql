-- The current hotels with the published means of their cell on real dates.
-- uses: hotel_current_upsert_stream, warm_feed_means
SELECT id AS idPk, weatherDate, name, geoHash, averageTemperature
FROM hotel_current_upsert_stream JOIN warm_feed_means USING (geoHash)
WHERE on_day IS NOT NULL
