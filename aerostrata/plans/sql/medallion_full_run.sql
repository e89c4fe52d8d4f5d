SELECT dataset, airport_name, country, other_name, other_type, distance_km
FROM gold
