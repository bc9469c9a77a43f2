-- Every booking with the first thing that is wrong with it.
-- uses: dated_bookings
SELECT
    id, hotel_id, srch_ci, srch_co,
    CASE
        WHEN hotel_id IS NULL THEN 'no_hotel'
        WHEN hotel_id NOT IN (SELECT hotels.id FROM hotels) THEN 'unknown_hotel'
        WHEN srch_ci IS NULL OR srch_co IS NULL THEN 'missing_date'
        WHEN nights IS NULL THEN 'bad_date'
        WHEN stay_type = 'erroneous_data' THEN 'erroneous_stay'
        ELSE 'ok'
    END AS status
FROM dated_bookings
