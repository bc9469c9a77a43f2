-- Each check-in counted in the seven week-long windows that hold its booking time.
-- uses: dated_bookings
SELECT
    (booked_at::DATE - days_back::INT)::TIMESTAMP AS window_start,
    window_start + INTERVAL 7 DAY AS window_end,
    country,
    count(*) AS checkin_count
FROM (
    SELECT booked_at, country, unnest(range(7)) AS days_back
    FROM dated_bookings JOIN hotels ON hotels.id = hotel_id
    WHERE srch_ci IS NOT NULL AND srch_co IS NOT NULL AND booked_at IS NOT NULL
)
GROUP BY window_start, country
