SELECT feed, json, min(reason) AS reason
FROM (
    SELECT feed, json, 'current' AS reason FROM current_records
    UNION ALL
    SELECT feed, json, 'recent' FROM message_rows
    QUALIFY msg_time >= max(msg_time) OVER (PARTITION BY feed) - INTERVAL 72 HOURS
)
GROUP BY feed, json
