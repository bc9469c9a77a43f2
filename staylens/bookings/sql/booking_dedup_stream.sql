-- Each distinct booking row once.
SELECT DISTINCT * FROM bookings
