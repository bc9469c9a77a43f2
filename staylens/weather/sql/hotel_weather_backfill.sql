-- Each hotel with the daily weather of its cell.
-- uses: hotel_cells, cell_days
SELECT hotel_id, on_day AS weather_date, readings, mean_c, min_c, max_c
FROM hotel_cells JOIN cell_days USING (geoHash)
