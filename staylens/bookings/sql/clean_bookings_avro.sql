-- The clean bookings are the same in every file format.
-- uses: clean_bookings_write
SELECT * FROM clean_bookings_write
