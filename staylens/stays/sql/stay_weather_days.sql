-- Each booking with the published means of its hotel's latest cell from check-in to check-out.
-- uses: dated_bookings, hotel_messages, warm_feed_means
WITH latest AS (
    SELECT id AS hotel_id, geoHash
    FROM hotel_messages
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT
    id, hotel_id, srch_ci, srch_co, weatherDate, averageTemperature,
    (on_day - check_in)::INT AS stay_day
FROM dated_bookings JOIN latest USING (hotel_id) JOIN warm_feed_means USING (geoHash)
WHERE on_day BETWEEN check_in AND check_out
