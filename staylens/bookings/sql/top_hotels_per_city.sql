-- The three busiest hotels of each city.
-- uses: hotel_idle_days
SELECT
    country,
    city,
    (row_number() OVER (PARTITION BY country, city ORDER BY checkin_count DESC, id))::INT
        AS city_rank,
    id AS hotel_id,
    hotel_name,
    checkin_count,
    checkin_count / sum(checkin_count) OVER (PARTITION BY country, city) AS city_share
FROM hotel_idle_days JOIN hotels ON id = clean_hotel_id
QUALIFY city_rank <= 3
