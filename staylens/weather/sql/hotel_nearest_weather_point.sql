-- Each hotel compared with every weather point of about its latitude.
WITH points AS (
    SELECT DISTINCT lng, lat FROM weather WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
), nearest AS (
    SELECT
        id, lng, lat,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(lat - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lng - longitude) / 2) ** 2
        ))) AS distance_km
    FROM (
        SELECT * FROM hotels WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    )
    JOIN points ON lat BETWEEN latitude - 0.5 AND latitude + 0.5
    WHERE distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(distance_km, 9), lat, lng) = 1
)
SELECT id AS hotel_id, lng AS point_lng, lat AS point_lat, distance_km
FROM hotels LEFT JOIN nearest USING (id)
