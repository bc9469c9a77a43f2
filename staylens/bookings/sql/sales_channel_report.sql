-- Sound stays per booking month, site and channel, beside the same month a year earlier.
-- uses: dated_bookings
WITH months AS (
    SELECT
        date_trunc('month', booked_at)::DATE AS booking_month, site_name, channel,
        count(*) AS stays,
        count(DISTINCT user_id) AS guests,
        sum(nights * if(srch_rm_cnt > 0, srch_rm_cnt, 0))::BIGINT AS room_nights,
        count(*) FILTER (is_mobile = 1) / stays AS mobile_share,
        count(*) FILTER (is_package = 1) / stays AS package_share
    FROM dated_bookings
    WHERE nights BETWEEN 1 AND 30 AND booked_at IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT months.*, months.room_nights / nullif(earlier.room_nights, 0) - 1 AS room_nights_growth
FROM months LEFT JOIN months AS earlier
    ON earlier.booking_month = months.booking_month - INTERVAL 12 MONTHS
    AND earlier.site_name IS NOT DISTINCT FROM months.site_name
    AND earlier.channel IS NOT DISTINCT FROM months.channel
