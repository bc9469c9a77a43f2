-- The transitive closure of all pairs of listings that share a city and a name or an address.
WITH RECURSIVE listings AS (
    SELECT
        id,
        nullif(lower(trim(country, ' ')), '') AS country,
        nullif(lower(trim(city, ' ')), '') AS city,
        nullif(lower(trim(hotel_name, ' ')), '') AS hotel_name,
        nullif(lower(trim(address, ' ')), '') AS address
    FROM hotels
), links AS (
    SELECT a.id AS one, b.id AS other
    FROM listings AS a JOIN listings AS b USING (country, city)
    WHERE a.hotel_name = b.hotel_name OR a.address = b.address
), reached (hotel_id, member) AS (
    SELECT id, id FROM hotels
    UNION
    SELECT hotel_id, other FROM reached JOIN links ON one = member
)
SELECT hotel_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY hotel_id
