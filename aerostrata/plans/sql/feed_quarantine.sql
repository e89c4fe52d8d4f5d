SELECT
    feed, msg_partition, msg_offset, 0 AS record_no,
    if(regexp_matches(json, '[^ \t\r\n]'), 'corrupt', 'empty') AS reason, json
FROM messages
WHERE objects IS NULL
UNION ALL
SELECT feed, msg_partition, msg_offset, record_no, if(is_envelope, 'envelope', 'no_name'), m.json
FROM records JOIN messages m USING (feed, msg_partition, msg_offset)
WHERE name IS NULL
