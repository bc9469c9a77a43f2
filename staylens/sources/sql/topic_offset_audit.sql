-- Gaps, backward times and repeated values in each partition of both topics.
WITH both_topics AS (
    SELECT 'hotel_topic' AS source_table, * FROM hotel_topic
    UNION ALL
    SELECT 'weather_topic', * FROM weather_topic
), judged AS (
    SELECT
        *,
        max(msg_time) OVER (PARTITION BY source_table, msg_partition ORDER BY msg_offset) AS newest,
        min(msg_offset) OVER (PARTITION BY source_table, msg_partition, msg_value) AS first_sent
    FROM both_topics
)
SELECT
    source_table,
    msg_partition,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    count(*) FILTER (msg_time < newest) AS out_of_order,
    count(msg_value) FILTER (msg_offset > first_sent) AS redelivered,
    count(*) FILTER (msg_value IS NULL) AS null_values
FROM judged
GROUP BY source_table, msg_partition
