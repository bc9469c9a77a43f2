-- Bookings per check-in year and first reason for having no weather.
-- uses: dated_bookings, hotel_idle_days, hotel_messages, feed_means
WITH published AS (
    SELECT id AS published_id, count(geoHash) AS cells FROM hotel_messages GROUP BY id
), warmest AS (
    SELECT id AS measured_id, on_day, max(averageTemperature) AS degrees
    FROM hotel_messages JOIN feed_means USING (geoHash)
    GROUP BY id, on_day
)
SELECT
    year(check_in)::INT AS checkin_year,
    CASE
        WHEN clean_hotel_id IS NULL THEN 'not_clean'
        WHEN check_in IS NULL THEN 'no_date'
        WHEN published_id IS NULL THEN 'no_message'
        WHEN cells = 0 THEN 'no_cell'
        WHEN degrees IS NULL THEN 'no_weather'
        WHEN degrees <= 1e-9 THEN 'too_cold'
        ELSE 'joined'
    END AS outcome,
    count(*) AS booking_count
FROM dated_bookings
LEFT JOIN hotel_idle_days ON clean_hotel_id = hotel_id
LEFT JOIN published ON published_id = hotel_id
LEFT JOIN warmest ON measured_id = hotel_id AND on_day = check_in
GROUP BY checkin_year, outcome
