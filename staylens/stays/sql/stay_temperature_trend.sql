-- Each sound stay with the mean and the change of its hotel's temperatures during it.
-- uses: dated_bookings, hotel_weather_backfill
SELECT
    id, hotel_id, srch_ci, srch_co,
    count(*)::INT AS weather_days,
    avg(daily.mean_c) AS mean_c,
    arg_max(daily.mean_c, weather_date) - arg_min(daily.mean_c, weather_date) AS trend_c
FROM (SELECT *, row_number() OVER () AS row_no FROM dated_bookings WHERE nights BETWEEN 1 AND 30)
JOIN hotel_weather_backfill AS daily USING (hotel_id)
WHERE weather_date BETWEEN check_in AND check_out
GROUP BY row_no, id, hotel_id, srch_ci, srch_co
