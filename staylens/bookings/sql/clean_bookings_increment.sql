-- The hotels booked from October 2017 on, with their totals without and with those bookings.
-- uses: dated_bookings, hotel_idle_days
WITH older AS (
    SELECT
        *,
        date_diff('day', lag(check_out) OVER in_order, check_in) AS gap
    FROM dated_bookings
    WHERE booked_at IS NULL OR booked_at < TIMESTAMP '2017-10-01'
    WINDOW in_order AS (PARTITION BY hotel_id ORDER BY srch_ci NULLS FIRST, srch_co NULLS FIRST)
), totals_before AS (
    SELECT
        hotel_id,
        sum(greatest(coalesce(gap, 0), 0))::BIGINT AS idle_days_before,
        count(*) AS checkin_count_before
    FROM older
    WHERE srch_ci IS NOT NULL AND srch_co IS NOT NULL
    GROUP BY hotel_id
), delivered AS (
    SELECT hotel_id, count(*) AS new_rows
    FROM dated_bookings
    WHERE booked_at >= TIMESTAMP '2017-10-01' AND hotel_id IS NOT NULL
    GROUP BY hotel_id
)
SELECT hotel_id, new_rows, idle_days_before, checkin_count_before, idle_days, checkin_count
FROM delivered
LEFT JOIN totals_before USING (hotel_id)
LEFT JOIN hotel_idle_days ON hotel_id = clean_hotel_id
