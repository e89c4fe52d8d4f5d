SELECT airport_name, country, other_name AS obstacle_name, other_type AS obstacle_type, distance_km
FROM gold
WHERE dataset = 'airport_obstacles'
