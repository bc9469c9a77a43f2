-- The gaps between a hotel's covered nights.
-- uses: hotel_nightly_occupancy
SELECT
    hotel_id,
    night + 1 AS first_night,
    next_night - 1 AS last_night,
    (next_night - night - 1)::INT AS idle_nights
FROM (
    SELECT *, lead(night) OVER (PARTITION BY hotel_id ORDER BY night) AS next_night
    FROM hotel_nightly_occupancy
)
WHERE next_night - night > 1
