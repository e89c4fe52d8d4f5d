SELECT lat AS latitude, lon AS longitude, name, country
FROM current_records
WHERE feed = 'airports'
