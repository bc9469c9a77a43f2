-- A guest's bookings in time order, cut wherever more than 30 minutes pass.
-- uses: dated_bookings
WITH flagged AS (
    SELECT
        *,
        booked_at > lag(booked_at) OVER (PARTITION BY user_id ORDER BY booked_at)
            + INTERVAL 30 MINUTE AS after_pause
    FROM dated_bookings
    WHERE user_id IS NOT NULL AND booked_at IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY booked_at) AS session_no
    FROM flagged
)
SELECT
    user_id,
    min(booked_at) AS session_start,
    max(booked_at) AS last_booked,
    count(*) AS booking_count,
    count(DISTINCT hotel_id) AS hotel_count
FROM numbered
GROUP BY user_id, session_no
