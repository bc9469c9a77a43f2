-- The messages that open a version, each valid until the next such message or withdrawal.
-- uses: hotel_events
WITH borders AS (
    SELECT *, [status, name, country, city, address, geoHash] AS content
    FROM hotel_events
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY event_no)
), periods AS (
    SELECT *, lead(sent_at) OVER (PARTITION BY id ORDER BY event_no) AS valid_to FROM borders
)
SELECT
    id,
    (row_number() OVER (PARTITION BY id ORDER BY event_no))::INT AS version_no,
    name, country, city, address, geoHash,
    sent_at AS valid_from,
    valid_to
FROM periods
WHERE status = 'ok'
