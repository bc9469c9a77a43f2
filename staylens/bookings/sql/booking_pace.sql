-- The nights of each hotel's check-in months that were booked some days before the month began.
-- uses: dated_bookings
SELECT
    hotel_id,
    checkin_month,
    sum(nights)::BIGINT AS nights,
    days_before,
    sum(if(booked_at < checkin_month - days_before, nights, 0))::BIGINT AS booked_nights,
    booked_nights / sum(nights) AS share
FROM (
    SELECT
        *,
        date_trunc('month', check_in)::DATE AS checkin_month,
        unnest([90, 30, 7, 0]) AS days_before
    FROM dated_bookings
    WHERE hotel_id IS NOT NULL AND booked_at IS NOT NULL AND nights BETWEEN 1 AND 30
)
GROUP BY hotel_id, checkin_month, days_before
