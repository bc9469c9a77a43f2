-- The weather rows that have a usable position, with their cell.
-- uses: position_cells
SELECT
    geoHash, lng, lat, wthr_date AS weather_date,
    CASE WHEN isfinite(avg_tmpr_c) THEN avg_tmpr_c END AS temperature
FROM weather JOIN position_cells USING (lat, lng)
