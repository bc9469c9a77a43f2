-- Whether the state is read as a table or as a stream, the joined rows are the same.
-- uses: state_bookings_stream
SELECT * FROM state_bookings_stream
