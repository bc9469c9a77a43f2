-- Stay counts per country and five-degree band of the temperature at check-in.
-- uses: dated_bookings, hotel_cells, cell_days
SELECT
    country,
    (floor((mean_c + 1e-9) / 5) * 5)::INT AS band_c,
    count(*) FILTER (stay_type = 'erroneous_data') AS erroneous_data_cnt,
    count(*) FILTER (stay_type = 'short_stay') AS short_stay_cnt,
    count(*) FILTER (stay_type = 'standart_stay') AS standart_stay_cnt,
    count(*) FILTER (stay_type = 'standart_extended_stay') AS standart_extended_stay_cnt,
    count(*) FILTER (stay_type = 'long_stay') AS long_stay_cnt,
    count(*) FILTER (srch_children_cnt > 0) AS with_children_cnt
FROM dated_bookings JOIN hotel_cells USING (hotel_id) JOIN cell_days USING (geoHash)
WHERE on_day = check_in AND nights IS NOT NULL
GROUP BY country, band_c
