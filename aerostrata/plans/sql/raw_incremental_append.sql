SELECT json, min(if(arrived < TIMESTAMPTZ '2025-03-10 00:00:00+00', 1, 2)) AS run_no
FROM (
    SELECT json, max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS arrived
    FROM message_rows
    WHERE feed = 'obstacles'
)
GROUP BY json
