SELECT feed, json, max(msg_time) AS last_time
FROM message_rows
GROUP BY feed, json
