-- Clean bookings with the latest message of their hotel whose cell was warm at check-in.
-- uses: clean_bookings_write, hotel_messages, warm_feed_means
WITH matches AS (
    SELECT weatherDate, averageTemperature, id AS idPk, name, country, city, address
    FROM hotel_messages JOIN warm_feed_means USING (geoHash)
    WHERE on_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, on_day ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT hotel_id, user_id, srch_ci, srch_co, srch_children_cnt, matches.*
FROM clean_bookings_write JOIN matches ON hotel_id = idPk AND srch_ci = weatherDate
