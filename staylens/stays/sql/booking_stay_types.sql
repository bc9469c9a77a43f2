-- Every booking with its nights and one flag per stay type.
-- uses: dated_bookings
SELECT
    id, hotel_id, srch_ci, srch_co,
    nights::INT AS date_diff,
    if(stay_type = 'erroneous_data', 1, 0) AS erroneous_data,
    if(stay_type = 'short_stay', 1, 0) AS short_stay,
    if(stay_type = 'standart_stay', 1, 0) AS standart_stay,
    if(stay_type = 'standart_extended_stay', 1, 0) AS standart_extended_stay,
    if(stay_type = 'long_stay', 1, 0) AS long_stay,
    coalesce(srch_children_cnt > 0, false) AS with_children
FROM dated_bookings
