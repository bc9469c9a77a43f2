-- The finite readings of the weather files per cell and real date.
-- uses: weather_geohash_enrich
SELECT
    geoHash,
    try_cast(weather_date AS DATE) AS on_day,
    count(*) AS readings,
    avg(temperature) AS mean_c,
    min(temperature) AS min_c,
    max(temperature) AS max_c
FROM weather_geohash_enrich
WHERE temperature IS NOT NULL
    AND regexp_full_match(weather_date, '\d{4}-\d\d-\d\d')
    AND weather_date >= '0001'
    AND on_day IS NOT NULL
GROUP BY geoHash, on_day
