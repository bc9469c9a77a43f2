-- Correlation and slope of a cell's daily check-ins on its daily temperature.
-- uses: dated_bookings, hotel_cells, cell_days
WITH demand AS (
    SELECT geoHash, check_in AS on_day, count(srch_co) AS checkins
    FROM dated_bookings JOIN hotel_cells USING (hotel_id)
    GROUP BY geoHash, check_in
), series AS (
    SELECT geoHash, mean_c AS x, coalesce(checkins, 0) AS y
    FROM cell_days LEFT JOIN demand USING (geoHash, on_day)
    WHERE geoHash IN (SELECT geoHash FROM hotel_cells)
)
SELECT
    geoHash,
    count(*) AS weather_days,
    sum(y)::BIGINT AS checkin_count,
    CASE WHEN max(y) > min(y) AND max(x) - min(x) >= 1e-9 THEN corr(y, x) END AS correlation,
    CASE WHEN correlation IS NOT NULL THEN regr_slope(y, x) END AS checkins_per_degree
FROM series
GROUP BY geoHash
