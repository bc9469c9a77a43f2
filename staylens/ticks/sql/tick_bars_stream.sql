-- Open, high, low and close per symbol and minute.
-- uses: tick_parse_stream
SELECT
    symbol,
    date_trunc('minute', "time") AS minute_start,
    first("value" ORDER BY "time", line_id) AS open_value,
    max("value") AS high_value,
    min("value") AS low_value,
    last("value" ORDER BY "time", line_id) AS close_value,
    count(*) AS tick_count
FROM tick_parse_stream
GROUP BY symbol, minute_start
