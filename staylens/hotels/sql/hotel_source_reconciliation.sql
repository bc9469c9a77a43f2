-- Each hotel id with its presence in the register, on the topic and in the bookings.
-- uses: hotel_messages
WITH published AS (
    SELECT id AS hotel_id, country, city, count(*) OVER (PARTITION BY id) AS messages
    FROM hotel_messages
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC
    ) = 1
), booked AS (
    SELECT hotel_id, count(*) AS booking_rows FROM bookings WHERE hotel_id IS NOT NULL GROUP BY 1
)
SELECT
    hotel_id,
    id IS NOT NULL AS in_register,
    coalesce(messages, 0) AS message_count,
    coalesce(booking_rows, 0) AS booking_count,
    CASE WHEN id IS NOT NULL AND messages > 0
        THEN (listed.country IS DISTINCT FROM published.country)
            OR (listed.city IS DISTINCT FROM published.city)
    END AS place_differs
FROM (SELECT *, id AS hotel_id FROM hotels) AS listed
FULL JOIN published USING (hotel_id)
FULL JOIN booked USING (hotel_id)
