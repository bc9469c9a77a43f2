-- Each hotel message adds its hotel's check-ins to the city it names.
-- uses: hotel_idle_days, hotel_messages
SELECT city, sum(checkin_count)::BIGINT AS checkin_count
FROM hotel_messages JOIN hotel_idle_days ON id = clean_hotel_id
GROUP BY city
