-- Every message of the hotel topic with its fields and its status. Times are plain UTC.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM hotel_topic
), objects AS (
    SELECT
        *,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS hotel
    FROM texts
)
SELECT
    msg_partition,
    msg_offset,
    make_timestamp(epoch_us(msg_time)) AS sent_at,
    try(decode(msg_key)) AS key_text,
    CASE WHEN json_type(hotel, '$.id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(hotel, '$.id') AS BIGINT) END AS id,
    CASE
        WHEN msg_value IS NULL THEN 'withdrawn'
        WHEN hotel IS NULL THEN 'malformed'
        WHEN id IS NULL THEN 'no_id'
        ELSE 'ok'
    END AS status,
    json_extract_string(hotel, '$.name') AS name,
    json_extract_string(hotel, '$.country') AS country,
    json_extract_string(hotel, '$.city') AS city,
    json_extract_string(hotel, '$.address') AS address,
    json_extract_string(hotel, '$.geoHash') AS geoHash
FROM objects
