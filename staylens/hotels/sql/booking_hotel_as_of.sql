-- Each booking with the hotel message that was the last event at booking time.
-- uses: dated_bookings, hotel_events
SELECT booking.id, hotel_id, date_time, name, country, city, geoHash, sent_at AS known_since
FROM dated_bookings AS booking
LEFT JOIN (SELECT * FROM hotel_events WHERE status = 'ok') AS hotel
    ON hotel.id = hotel_id
    AND sent_at <= booked_at
    AND booked_at < coalesce(next_at, TIMESTAMP 'infinity')
