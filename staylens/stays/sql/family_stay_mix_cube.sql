-- Stay counts for every subset of country, check-in year and presence of children.
-- uses: dated_bookings
SELECT
    grouping(country, checkin_year, with_children)::INT AS rolled_up,
    country, checkin_year, with_children,
    count(*) FILTER (stay_type = 'erroneous_data') AS erroneous_data_cnt,
    count(*) FILTER (stay_type = 'short_stay') AS short_stay_cnt,
    count(*) FILTER (stay_type = 'standart_stay') AS standart_stay_cnt,
    count(*) FILTER (stay_type = 'standart_extended_stay') AS standart_extended_stay_cnt,
    count(*) FILTER (stay_type = 'long_stay') AS long_stay_cnt
FROM (
    SELECT
        country,
        stay_type,
        year(check_in)::INT AS checkin_year,
        coalesce(srch_children_cnt > 0, false) AS with_children
    FROM dated_bookings JOIN hotels ON hotels.id = hotel_id
    WHERE nights IS NOT NULL
)
GROUP BY CUBE (country, checkin_year, with_children)
HAVING count(*) > 0
