-- Each guest's distinct stays expanded to nights, and the nights covered more than once.
-- uses: dated_bookings
WITH distinct_stays AS (
    SELECT DISTINCT user_id, hotel_id, check_in, nights
    FROM dated_bookings
    WHERE nights BETWEEN 1 AND 30 AND user_id IS NOT NULL AND hotel_id IS NOT NULL
), per_night AS (
    SELECT
        user_id,
        check_in + night_no::INT AS night,
        count(*) AS held,
        count(*) FILTER (night_no = 0) AS arrivals
    FROM (SELECT *, unnest(range(nights)) AS night_no FROM distinct_stays)
    GROUP BY user_id, night
)
SELECT
    user_id,
    sum(arrivals)::BIGINT AS stays,
    count(*) FILTER (held > 1) AS overlap_nights,
    max(held) AS peak_stays,
    first(night ORDER BY held DESC, night) AS peak_night
FROM per_night
GROUP BY user_id
HAVING max(held) > 1
