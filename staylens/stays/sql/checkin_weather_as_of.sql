-- Every booking with its hotel's latest temperature of the week up to check-in.
-- uses: dated_bookings, hotel_weather_backfill
SELECT
    id, booking.hotel_id, srch_ci, weather_date, mean_c, (check_in - weather_date)::INT AS age_days
FROM (SELECT *, row_number() OVER () AS row_no FROM dated_bookings) AS booking
LEFT JOIN hotel_weather_backfill AS daily
    ON daily.hotel_id = booking.hotel_id AND weather_date BETWEEN check_in - 7 AND check_in
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY weather_date DESC) = 1
