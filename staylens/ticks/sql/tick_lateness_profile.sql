-- The ticks that lag the newest time so far by more than each delay.
-- uses: tick_parse_stream
WITH lags AS (
    SELECT
        "value",
        epoch_ms(max("time") OVER (ORDER BY received_at, line_id)) - epoch_ms("time") AS lateness
    FROM tick_parse_stream JOIN tick_lines USING (line_id)
)
SELECT
    delay_ms,
    count(lateness) AS late_ticks,
    coalesce(sum("value"), 0) AS late_value,
    count(lateness) / nullif((SELECT count(*) FROM lags), 0) AS late_share
FROM (SELECT unnest([0, 500, 10000, 120000, 600000])::BIGINT AS delay_ms)
LEFT JOIN lags ON lateness > delay_ms
GROUP BY delay_ms
