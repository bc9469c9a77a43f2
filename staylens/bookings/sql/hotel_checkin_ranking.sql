-- Hotels ranked by check-ins.
-- uses: hotel_idle_days
SELECT
    clean_hotel_id AS hotel_id, hotel_name, checkin_count, idle_days,
    rank() OVER (ORDER BY checkin_count DESC) AS checkin_rank
FROM hotel_idle_days LEFT JOIN hotels ON id = clean_hotel_id
