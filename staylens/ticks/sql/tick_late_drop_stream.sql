-- The sums of the ticks whose window was still open in their quarter hour of arrival.
-- uses: tick_parse_stream
WITH judged AS (
    SELECT
        "value",
        time_bucket(INTERVAL 10 SECOND, "time") AS window_start,
        window_start + INTERVAL 10 SECOND AS window_end,
        max("time") OVER (
            ORDER BY floor(epoch_us(received_at) / 900000000)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 500 MILLISECOND AS watermark
    FROM tick_parse_stream JOIN tick_lines USING (line_id)
)
SELECT window_start, window_end, sum("value") AS total, count(*) AS tick_count
FROM judged
WHERE watermark IS NULL OR window_end > watermark
GROUP BY window_start, window_end
