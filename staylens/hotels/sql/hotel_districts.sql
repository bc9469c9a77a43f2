-- The transitive closure of all pairs of hotels at most 1 km apart.
WITH RECURSIVE placed AS (
    SELECT id, latitude AS lat, longitude AS lng
    FROM hotels
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), links AS (
    SELECT a.id AS one, b.id AS other
    FROM placed AS a JOIN placed AS b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE 2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
    ))) <= 1
), reached (hotel_id, member) AS (
    SELECT id, id FROM placed
    UNION
    SELECT hotel_id, other FROM reached JOIN links ON one = member
)
SELECT hotel_id, min(member) AS district_id, count(*) AS district_size
FROM reached
GROUP BY hotel_id
