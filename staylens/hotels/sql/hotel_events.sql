-- Each hotel's messages and withdrawals, numbered in order, with the time of the next one.
-- uses: hotel_messages
SELECT
    *,
    row_number() OVER in_order AS event_no,
    lead(sent_at) OVER in_order AS next_at
FROM (
    SELECT
        * EXCLUDE (id),
        CASE WHEN status = 'withdrawn' AND regexp_full_match(key_text, '[+-]?\d+')
            THEN try_cast(key_text AS BIGINT) ELSE id END AS id
    FROM hotel_messages
)
WHERE id IS NOT NULL
WINDOW in_order AS (PARTITION BY id ORDER BY sent_at, msg_partition, msg_offset)
