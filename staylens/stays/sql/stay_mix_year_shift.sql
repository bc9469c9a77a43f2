-- Each hotel's stay types in 2016 against 2017.
-- uses: dated_bookings
WITH per_type AS (
    SELECT
        hotel_id,
        stay_type,
        if(stay_type = 'erroneous_data', 0, min(nights)) AS type_order,
        count(*) FILTER (year(check_in) = 2016) AS earlier,
        count(*) FILTER (year(check_in) = 2017) AS later
    FROM dated_bookings
    WHERE hotel_id IS NOT NULL AND nights IS NOT NULL AND year(check_in) IN (2016, 2017)
    GROUP BY hotel_id, stay_type
), shares AS (
    SELECT
        *,
        earlier / nullif(sum(earlier) OVER (PARTITION BY hotel_id), 0)
            - later / nullif(sum(later) OVER (PARTITION BY hotel_id), 0) AS change
    FROM per_type
)
SELECT
    hotel_id,
    sum(earlier)::BIGINT AS bookings_2016,
    sum(later)::BIGINT AS bookings_2017,
    first(stay_type ORDER BY earlier DESC, type_order) FILTER (earlier > 0) AS type_2016,
    first(stay_type ORDER BY later DESC, type_order) FILTER (later > 0) AS type_2017,
    sum(abs(change)) / 2 AS mix_shift
FROM shares
GROUP BY hotel_id
