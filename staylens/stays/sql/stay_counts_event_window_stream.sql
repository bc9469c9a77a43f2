-- Stay counts per hotel and ten minutes of booking time.
-- uses: dated_bookings
SELECT
    hotel_id,
    time_bucket(INTERVAL 10 MINUTE, booked_at) AS window_start,
    sum(nights)::BIGINT AS durationSum,
    count(*) FILTER (stay_type = 'erroneous_data') AS erroneous_data_cnt,
    count(*) FILTER (stay_type = 'short_stay') AS short_stay_cnt,
    count(*) FILTER (stay_type = 'standart_stay') AS standart_stay_cnt,
    count(*) FILTER (stay_type = 'standart_extended_stay') AS standart_extended_stay_cnt,
    count(*) FILTER (stay_type = 'long_stay') AS long_stay_cnt,
    max(booked_at) AS last_booked,
    greatest(
        erroneous_data_cnt, short_stay_cnt, standart_stay_cnt, standart_extended_stay_cnt,
        long_stay_cnt
    ) AS most_popular_stay_cnt,
    CASE most_popular_stay_cnt
        WHEN erroneous_data_cnt THEN 'erroneous_data'
        WHEN short_stay_cnt THEN 'short_stay'
        WHEN standart_stay_cnt THEN 'standart_stay'
        WHEN standart_extended_stay_cnt THEN 'standart_extended_stay'
        WHEN long_stay_cnt THEN 'long_stay'
    END AS most_popular_stay_type
FROM dated_bookings
WHERE hotel_id IS NOT NULL AND booked_at IS NOT NULL
GROUP BY hotel_id, window_start
