-- Bookings with their dates and booking time as typed values, null unless the text is exact.
SELECT
    *,
    date_diff('day', check_in, check_out) AS nights,
    CASE
        WHEN nights <= 0 OR nights > 30 THEN 'erroneous_data'
        WHEN nights = 1 THEN 'short_stay'
        WHEN nights <= 7 THEN 'standart_stay'
        WHEN nights <= 14 THEN 'standart_extended_stay'
        WHEN nights <= 30 THEN 'long_stay'
    END AS stay_type
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(srch_ci, '\d{4}-\d\d-\d\d') AND srch_ci >= '0001'
            THEN try_cast(srch_ci AS DATE) END AS check_in,
        CASE WHEN regexp_full_match(srch_co, '\d{4}-\d\d-\d\d') AND srch_co >= '0001'
            THEN try_cast(srch_co AS DATE) END AS check_out,
        CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND date_time >= '0001'
            THEN try_cast(date_time AS TIMESTAMP) END AS booked_at
    FROM bookings
)
