WITH ordered AS (
    SELECT
        feed, msg_partition, msg_offset, count(*) AS copies,
        msg_offset - lag(msg_offset) OVER log - 1 AS skipped,
        max(epoch_us(msg_time)) OVER log - epoch_us(msg_time) AS delay_us
    FROM message_rows
    GROUP BY feed, msg_partition, msg_offset, msg_time
    WINDOW log AS (PARTITION BY feed, msg_partition ORDER BY msg_offset)
)
SELECT
    feed, msg_partition, count(*) AS messages, sum(copies - 1)::BIGINT AS redelivered,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - count(*) AS missing_offsets,
    count(*) FILTER (skipped > 0) AS gaps,
    count(*) FILTER (delay_us > 0) AS late_messages,
    max(delay_us) // 1000 AS max_late_ms
FROM ordered
GROUP BY feed, msg_partition
