-- The guests who booked in each month after that of their first booking.
-- uses: dated_bookings
WITH firsts AS (
    SELECT user_id, date_trunc('month', min(booked_at))::DATE AS cohort_month
    FROM dated_bookings
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT
    cohort_month,
    date_diff('month', cohort_month, booked_at)::INT AS months_later,
    count(DISTINCT user_id) AS guests,
    guests / any_value(cohort_size) AS share
FROM dated_bookings JOIN firsts USING (user_id) JOIN sizes USING (cohort_month)
WHERE booked_at IS NOT NULL
GROUP BY cohort_month, months_later
