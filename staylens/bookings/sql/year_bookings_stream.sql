-- Five columns of the clean bookings of 2017.
-- uses: clean_bookings_write
SELECT hotel_id, user_id, srch_ci, srch_co, srch_children_cnt, date_year, date_month
FROM clean_bookings_write
WHERE date_year = 2017
