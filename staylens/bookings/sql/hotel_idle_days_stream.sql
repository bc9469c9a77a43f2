-- Once all batches are in, the stored idle days are those of all bookings.
-- uses: hotel_idle_days
SELECT * FROM hotel_idle_days
