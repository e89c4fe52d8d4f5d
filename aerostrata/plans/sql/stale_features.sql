SELECT feed, name, min(msg_time) AS first_seen, max(msg_time) AS last_seen, count(*) AS sightings
FROM named_records
JOIN (SELECT feed, max(msg_time) AS newest FROM message_rows GROUP BY feed) USING (feed)
GROUP BY feed, name, newest
HAVING last_seen < newest - INTERVAL 168 HOURS
