-- The lines with seven sound fields and a whole number first, as typed hotels.
WITH cut AS (
    SELECT
        line_id,
        raw_line,
        regexp_extract_all(raw_line || ',', '(?s)("(?:[^"\\]|\\.)*"|[^",][^,]*|),', 1) AS parts
    FROM hotel_lines
), unquoted AS (
    SELECT
        line_id,
        [
            nullif(
                CASE WHEN part LIKE '"%'
                    THEN regexp_replace(part[2:-2], '\\(["\\])', '\1', 'g') ELSE part END,
                ''
            )
            FOR part IN parts
        ] AS fields,
        [
            CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(field AS DOUBLE))
                THEN try_cast(field AS DOUBLE) END
            FOR field IN fields
        ] AS numbers
    FROM cut
    WHERE len(parts) = 7 AND array_to_string(parts, ',') = raw_line
)
SELECT
    line_id,
    try_cast(fields[1] AS BIGINT) AS id,
    fields[2] AS hotel_name,
    fields[3] AS country,
    fields[4] AS city,
    fields[5] AS address,
    numbers[6] AS latitude,
    numbers[7] AS longitude
FROM unquoted
WHERE regexp_full_match(fields[1], '[+-]?\d+') AND id IS NOT NULL
