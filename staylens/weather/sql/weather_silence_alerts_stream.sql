-- Consecutive messages of a cell more than 72 hours apart, and cells not heard for that long.
-- uses: weather_topic_decode_stream
WITH heard AS (
    SELECT geoHash, make_timestamp(epoch_us(msg_time)) AS heard_at
    FROM weather_topic JOIN weather_topic_decode_stream USING (msg_partition, msg_offset)
), pauses AS (
    SELECT
        geoHash,
        heard_at AS silent_from,
        lead(heard_at) OVER (PARTITION BY geoHash ORDER BY heard_at) AS heard_again
    FROM heard
    WHERE geoHash IS NOT NULL
)
SELECT *
FROM pauses
WHERE coalesce(heard_again, (SELECT max(heard_at) FROM heard)) > silent_from + INTERVAL 72 HOUR
