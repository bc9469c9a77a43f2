-- Twenty iterations of PageRank over guests' moves between hotels.
-- uses: dated_bookings
WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, check_in, hotel_id
    FROM dated_bookings
    WHERE user_id IS NOT NULL AND hotel_id IS NOT NULL AND check_in IS NOT NULL
), moves AS (
    SELECT
        lag(hotel_id) OVER (PARTITION BY user_id ORDER BY check_in, hotel_id) AS giver,
        hotel_id AS taker
    FROM visits
), edges AS (
    SELECT giver, taker, count(*) / sum(count(*)) OVER (PARTITION BY giver) AS part
    FROM moves
    WHERE giver <> taker
    GROUP BY giver, taker
    UNION ALL
    SELECT DISTINCT hotel_id, hotel_id, 0 FROM visits
), scores (iteration, hotel_id, score) AS (
    SELECT 0, hotel_id, 1 / count(*) OVER () FROM visits GROUP BY hotel_id
    UNION ALL
    -- Whatever does not travel along an edge is spread evenly.
    SELECT
        iteration + 1,
        taker,
        0.85 * received + (0.15 + 0.85 * (1 - sum(received) OVER ())) / count(*) OVER ()
    FROM (
        SELECT iteration, taker, sum(score * part) AS received
        FROM scores JOIN edges ON giver = hotel_id
        WHERE iteration < 20
        GROUP BY iteration, taker
    )
)
SELECT hotel_id, score FROM scores WHERE iteration = 20
