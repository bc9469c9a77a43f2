-- The grid row, grid column and four-character geohash of every hotel or weather position.
WITH positions AS (
    SELECT lat, lng FROM weather UNION SELECT latitude, longitude FROM hotels
), squares AS (
    SELECT
        lat,
        lng,
        least(floor(lat / 180 * 1024) + 512, 1023)::INT AS grid_row,
        least(floor(lng / 360 * 1024) + 512, 1023)::INT AS grid_column
    FROM positions
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
), codes AS (
    SELECT
        *,
        list_sum([
            (((grid_column >> place) & 1) * 2 + ((grid_row >> place) & 1)) << (2 * place)
            FOR place IN range(10)
        ])::INT AS code
    FROM squares
)
SELECT
    * EXCLUDE (code),
    array_to_string([
        substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> shift) & 31) + 1, 1)
        FOR shift IN [15, 10, 5, 0]
    ], '') AS geoHash
FROM codes
