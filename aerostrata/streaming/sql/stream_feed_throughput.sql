SELECT
    feed,
    to_timestamp(epoch_us(msg_time) // 360000000 * 360) AS period_start,
    count(*) AS messages,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS bytes,
    count(*) FILTER (objects IS NULL) AS corrupt,
    sum(coalesce(len(objects), 0))::BIGINT AS records
FROM messages
GROUP BY feed, period_start
