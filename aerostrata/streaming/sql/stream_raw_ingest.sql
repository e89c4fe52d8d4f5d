SELECT DISTINCT feed, json
FROM message_rows
