-- Each check-in with the check-out of the booking before it, and the days between them.
-- uses: dated_bookings
SELECT hotel_id, srch_ci, srch_co, last_checkout, greatest(coalesce(gap, 0), 0)::INT AS date_diff
FROM (
    SELECT
        *,
        lag(srch_co) OVER in_order AS last_checkout,
        date_diff('day', lag(check_out) OVER in_order, check_in) AS gap
    FROM dated_bookings
    WHERE hotel_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY hotel_id ORDER BY srch_ci NULLS FIRST, srch_co NULLS FIRST)
)
WHERE srch_ci IS NOT NULL AND srch_co IS NOT NULL
