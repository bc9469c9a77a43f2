-- The feed's mean temperature per geohash and date text; on_day is that date if it is real.
-- uses: weather_topic_decode_stream
SELECT
    geoHash,
    weather_date AS weatherDate,
    CASE WHEN regexp_full_match(weather_date, '\d{4}-\d\d-\d\d') AND weather_date >= '0001'
        THEN try_cast(weather_date AS DATE) END AS on_day,
    avg(temperature) AS averageTemperature
FROM weather_topic_decode_stream
WHERE temperature IS NOT NULL
GROUP BY geoHash, weather_date
