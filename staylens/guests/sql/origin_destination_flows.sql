-- Sound stays from each home country to each hotel country.
-- uses: dated_bookings
SELECT
    user_location_country,
    country,
    count(*) AS stays,
    count(DISTINCT user_id) AS guests,
    sum(booking.nights)::BIGINT AS nights,
    avg(orig_destination_distance) FILTER (isfinite(orig_destination_distance)) AS mean_distance,
    count(*) / sum(count(*)) OVER (PARTITION BY user_location_country) AS origin_share
FROM dated_bookings AS booking JOIN hotels ON hotels.id = hotel_id
WHERE booking.nights BETWEEN 1 AND 30
GROUP BY user_location_country, country
