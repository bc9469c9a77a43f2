-- Every day of each cell's span, between the nearest earlier and later day with readings.
-- uses: cell_days
WITH calendar AS (
    SELECT geoHash, min(on_day) + unnest(range(max(on_day) - min(on_day) + 1))::INT AS weather_date
    FROM cell_days
    GROUP BY geoHash
)
SELECT
    calendar.geoHash,
    weather_date,
    earlier.mean_c + (later.mean_c - earlier.mean_c) * (weather_date - earlier.on_day)
        / greatest(later.on_day - earlier.on_day, 1) AS mean_c,
    earlier.on_day <> weather_date AS interpolated
FROM calendar
ASOF JOIN cell_days AS earlier
    ON calendar.geoHash = earlier.geoHash AND weather_date >= earlier.on_day
ASOF JOIN cell_days AS later
    ON calendar.geoHash = later.geoHash AND weather_date <= later.on_day
