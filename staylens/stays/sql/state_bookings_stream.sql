-- The clean bookings of 2017 beside their hotel's initial state.
-- uses: initial_stay_state_stream, year_bookings_stream
SELECT * EXCLUDE (durationSum, date_year, date_month)
FROM initial_stay_state_stream JOIN year_bookings_stream ON hotel_id = group_hotel_id
