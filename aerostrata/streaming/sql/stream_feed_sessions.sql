WITH marked AS (
    SELECT feed, msg_partition, msg_time, msg_time - INTERVAL 30 MINUTES > lag(msg_time)
        OVER (PARTITION BY feed, msg_partition ORDER BY msg_time) AS is_start
    FROM messages
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY feed, msg_partition ORDER BY msg_time)
        AS starts
    FROM marked
)
SELECT
    feed, msg_partition, min(msg_time) AS first_time, max(msg_time) AS last_time,
    count(*) AS messages
FROM numbered
GROUP BY feed, msg_partition, starts
