-- All pairs of hotels with two guests in common, ranked by the similarity of their guests.
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY hotel_id) AS guests
    FROM (SELECT DISTINCT user_id, hotel_id FROM bookings)
    WHERE user_id IS NOT NULL AND hotel_id IS NOT NULL
), pairs AS (
    SELECT
        own.hotel_id, rival.hotel_id AS rival_id, count(*) AS shared_guests,
        count(*) / (own.guests + rival.guests - count(*)) AS similarity
    FROM visits AS own JOIN visits AS rival USING (user_id)
    WHERE own.hotel_id <> rival.hotel_id
    GROUP BY own.hotel_id, rival.hotel_id, own.guests, rival.guests
    HAVING count(*) >= 2
)
SELECT
    hotel_id,
    row_number() OVER (PARTITION BY hotel_id ORDER BY similarity DESC, rival_id)::INT AS rival_rank,
    rival_id, shared_guests, similarity
FROM pairs
QUALIFY rival_rank <= 5
