SELECT name AS airport_name, country, if(is_located, 'none_in_range', 'no_position') AS reason
FROM current_records
WHERE feed = 'airports'
    AND name NOT IN (SELECT airport_name FROM gold WHERE dataset = 'airport_airspaces')
