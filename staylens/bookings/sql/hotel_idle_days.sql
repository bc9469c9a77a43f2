-- Each hotel's summed gaps and its number of check-ins.
-- uses: booking_idle_gaps
SELECT hotel_id AS clean_hotel_id, sum(date_diff)::BIGINT AS idle_days, count(*) AS checkin_count
FROM booking_idle_gaps
GROUP BY hotel_id
