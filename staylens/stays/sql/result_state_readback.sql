-- The merged state over the bookings up to each quarter of 2017 that has any.
-- uses: initial_stay_state_stream, dated_bookings
WITH streamed AS (
    SELECT *
    FROM initial_stay_state_stream JOIN dated_bookings ON hotel_id = group_hotel_id
    WHERE year(check_in) = 2017
), quarters AS (
    SELECT DISTINCT quarter(check_in)::INT AS snapshot_no FROM streamed
)
SELECT
    snapshot_no,
    snapshot_no = max(snapshot_no) OVER () AS is_latest,
    hotel_id,
    max(erroneous_data_cnt) + count(*) FILTER (stay_type = 'erroneous_data') AS erroneous_data,
    max(short_stay_cnt) + count(*) FILTER (stay_type = 'short_stay') AS short_stay,
    max(standart_stay_cnt) + count(*) FILTER (stay_type = 'standart_stay') AS standart_stay,
    max(standart_extended_stay_cnt) + count(*) FILTER (stay_type = 'standart_extended_stay')
        AS standart_extended_stay,
    max(long_stay_cnt) + count(*) FILTER (stay_type = 'long_stay') AS long_stay,
    sum(srch_children_cnt)::BIGINT AS children_cnt,
    coalesce(children_cnt > 0, false) AS with_children,
    greatest(erroneous_data, short_stay, standart_stay, standart_extended_stay, long_stay)
        AS most_popular_stay_cnt_new,
    CASE most_popular_stay_cnt_new
        WHEN erroneous_data THEN 'erroneous_data'
        WHEN short_stay THEN 'short_stay'
        WHEN standart_stay THEN 'standart_stay'
        WHEN standart_extended_stay THEN 'standart_extended_stay'
        WHEN long_stay THEN 'long_stay'
    END AS most_popular_stay_type_new
FROM streamed JOIN quarters ON quarter(check_in) <= snapshot_no
GROUP BY snapshot_no, hotel_id
