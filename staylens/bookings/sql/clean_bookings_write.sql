-- The bookings of hotels with a check-in, with the hotel's totals and the check-in month.
-- uses: dated_bookings, hotel_idle_days
SELECT
    * EXCLUDE (check_in, check_out, booked_at, nights, stay_type),
    year(check_in)::INT AS date_year,
    month(check_in)::INT AS date_month
FROM dated_bookings JOIN hotel_idle_days ON hotel_id = clean_hotel_id
