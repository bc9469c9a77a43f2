-- Every booking, unchanged.
SELECT * FROM bookings
