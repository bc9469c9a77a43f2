-- Nearest-rank percentiles from each hotel's sorted lead times.
-- uses: dated_bookings
SELECT
    hotel_id,
    count(*) AS booking_count,
    avg(lead_days) AS mean_days,
    list(lead_days ORDER BY lead_days)[(50 * count(*) + 99) // 100]::INT AS p50_days,
    list(lead_days ORDER BY lead_days)[(90 * count(*) + 99) // 100]::INT AS p90_days,
    list(lead_days ORDER BY lead_days)[(99 * count(*) + 99) // 100]::INT AS p99_days
FROM (SELECT hotel_id, check_in - booked_at::DATE AS lead_days FROM dated_bookings)
WHERE hotel_id IS NOT NULL AND lead_days >= 0
GROUP BY hotel_id
