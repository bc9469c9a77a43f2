-- Every message of the weather topic as a typed reading with a status.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM weather_topic
), objects AS (
    SELECT
        *,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS reading
    FROM texts
), fields AS (
    SELECT
        *,
        try_cast(json_extract(reading, '$.lng')::VARCHAR AS DOUBLE) AS lng,
        try_cast(json_extract(reading, '$.lat')::VARCHAR AS DOUBLE) AS lat,
        json_extract_string(reading, '$.weather_date') AS weather_date,
        json_extract_string(reading, '$.geoHash') AS geoHash,
        json_extract_string(reading, '$.temperature') AS degrees,
        CASE WHEN regexp_full_match(degrees, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(degrees AS DOUBLE))
            THEN try_cast(degrees AS DOUBLE) END AS temperature
    FROM objects
)
SELECT
    msg_partition,
    msg_offset,
    CASE
        WHEN reading IS NULL THEN 'malformed'
        WHEN coalesce(geoHash, '') = '' THEN 'no_cell'
        WHEN try_cast(weather_date AS DATE) IS NULL OR weather_date < '0001'
            OR NOT regexp_full_match(weather_date, '\d{4}-\d\d-\d\d') THEN 'bad_date'
        WHEN temperature IS NULL THEN 'bad_temperature'
        ELSE 'ok'
    END AS status,
    lng, lat, weather_date, geoHash, temperature
FROM fields
