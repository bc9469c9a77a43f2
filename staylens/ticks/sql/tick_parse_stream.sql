-- The lines that are ticks, as typed columns.
SELECT
    line_id,
    make_timestamp(try_cast(parts[1][:14] AS BIGINT) * 1000) AS "time",
    parts[2] AS symbol,
    try_cast(parts[3] AS DOUBLE) AS "value"
FROM (SELECT line_id, string_split(raw_line, ',') AS parts FROM tick_lines)
WHERE regexp_full_match(parts[1], '\d{1,14}')
    AND regexp_full_match(parts[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(try_cast(parts[3] AS DOUBLE))
