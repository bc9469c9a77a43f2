-- The sum of all ticks per ten seconds.
-- uses: tick_parse_stream
SELECT
    time_bucket(INTERVAL 10 SECOND, "time") AS window_start,
    window_start + INTERVAL 10 SECOND AS window_end,
    sum("value") AS total
FROM tick_parse_stream
GROUP BY window_start
