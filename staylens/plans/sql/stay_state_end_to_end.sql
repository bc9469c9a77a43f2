-- Each hotel of the final state with what the stages before it hold for that hotel.
-- uses: hotel_idle_days, hotel_weather_stream, booking_weather_stream, initial_stay_state_stream
-- uses: state_bookings_stream, final_stay_state_stream
SELECT
    merged.hotel_id,
    idle_days,
    (SELECT count(*) FROM hotel_weather_stream WHERE idPk = merged.hotel_id) AS hotel_weather_rows,
    (SELECT count(*) FROM booking_weather_stream WHERE idPk = merged.hotel_id)
        AS booking_weather_rows,
    (SELECT count(*) FROM state_bookings_stream AS joined WHERE joined.hotel_id = merged.hotel_id)
        AS state_booking_rows,
    most_popular_stay_type,
    with_children,
    most_popular_stay_cnt_new,
    most_popular_stay_type_new
FROM final_stay_state_stream AS merged
JOIN initial_stay_state_stream ON group_hotel_id = merged.hotel_id
JOIN hotel_idle_days ON clean_hotel_id = merged.hotel_id
