-- Half the summed differences between each month's shares of a field's values and those of 2016.
-- uses: dated_bookings
WITH cells AS (
    SELECT date_trunc('month', booked_at)::DATE AS booking_month, column_name, code
    FROM dated_bookings UNPIVOT INCLUDE NULLS (code FOR column_name IN (
        site_name, posa_continent, user_location_country, user_location_region, user_location_city,
        is_mobile, is_package, channel, srch_adults_cnt, srch_children_cnt, srch_rm_cnt,
        srch_destination_id, srch_destination_type_id, hotel_id
    ))
    WHERE booked_at IS NOT NULL
), baseline AS (
    SELECT column_name, code, count(*) AS base FROM cells WHERE year(booking_month) = 2016
    GROUP BY ALL
), compared AS (
    SELECT
        booking_month, column_name, code, sum(own) AS own_rows, sum(base) AS base_rows,
        own_rows / sum(own_rows) OVER field - base_rows / nullif(sum(base_rows) OVER field, 0)
            AS gap
    FROM (
        SELECT booking_month, column_name, code, 1 AS own, 0 AS base FROM cells
        UNION ALL
        SELECT booking_month, column_name, code, 0, base
        FROM baseline, (SELECT DISTINCT booking_month FROM cells)
    )
    GROUP BY booking_month, column_name, code
    WINDOW field AS (PARTITION BY booking_month, column_name)
)
SELECT
    booking_month, column_name,
    sum(own_rows)::BIGINT AS row_count,
    sum(if(code IS NULL, own_rows, 0))::BIGINT AS null_count,
    count(code) FILTER (own_rows > 0) AS distinct_values,
    sum(if(code IS NOT NULL AND base_rows = 0, own_rows, 0))::BIGINT AS unseen_rows,
    sum(abs(gap)) / 2 AS drift
FROM compared
GROUP BY ALL
