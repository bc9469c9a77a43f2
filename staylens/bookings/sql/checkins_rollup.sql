-- Registered hotels and their totals by city, by country and overall.
-- uses: hotel_idle_days
SELECT
    CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END
        AS area_level,
    country,
    city,
    count(*) AS hotel_count,
    sum(checkin_count)::BIGINT AS checkin_count,
    sum(idle_days)::BIGINT AS idle_days
FROM hotel_idle_days JOIN hotels ON id = clean_hotel_id
GROUP BY ROLLUP (country, city)
HAVING count(*) > 0
