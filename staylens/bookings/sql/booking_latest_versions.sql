-- The latest row of each booking id.
-- uses: dated_bookings
SELECT
    * EXCLUDE (check_in, check_out, booked_at, nights, stay_type),
    count(*) OVER (PARTITION BY id) AS copies
FROM dated_bookings
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY
        booked_at DESC, srch_ci DESC, srch_co DESC, date_time DESC, site_name DESC,
        posa_continent DESC, user_location_country DESC, user_location_region DESC,
        user_location_city DESC, orig_destination_distance DESC, user_id DESC, is_mobile DESC,
        is_package DESC, channel DESC, srch_adults_cnt DESC, srch_children_cnt DESC,
        srch_rm_cnt DESC, srch_destination_id DESC, srch_destination_type_id DESC, hotel_id DESC
) = 1
