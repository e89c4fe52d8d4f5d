SELECT DISTINCT response_id, feed AS topic, body AS json
FROM poll_responses
WHERE status_code BETWEEN 200 AND 299 AND body IS NOT NULL
