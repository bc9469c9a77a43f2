-- Every sound stay expanded to its nights, counted per hotel and night.
-- uses: dated_bookings
SELECT
    hotel_id,
    check_in + night_no::INT AS night,
    count(*) AS stays,
    sum(greatest(srch_rm_cnt, 0))::BIGINT AS rooms,
    (sum(greatest(srch_adults_cnt, 0)) + sum(greatest(srch_children_cnt, 0)))::BIGINT AS guests
FROM (
    SELECT *, unnest(range(nights)) AS night_no
    FROM dated_bookings
    WHERE nights BETWEEN 1 AND 30 AND hotel_id IS NOT NULL
)
GROUP BY hotel_id, night
