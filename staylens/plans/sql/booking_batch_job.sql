-- Both check-in reports, and the clean bookings per month.
-- uses: checkins_by_city, checkins_by_country, clean_bookings_write
SELECT 'city' AS section, city AS label, checkin_count AS total FROM checkins_by_city
UNION ALL
SELECT 'country', country, checkin_count FROM checkins_by_country
UNION ALL
SELECT 'clean', printf('%04d-%02d', date_year, date_month), count(*)
FROM clean_bookings_write
GROUP BY date_year, date_month
