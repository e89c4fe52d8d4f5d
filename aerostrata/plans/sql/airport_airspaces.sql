SELECT airport_name, country, other_name AS airspace_name, other_type AS airspace_type, distance_km
FROM gold
WHERE dataset = 'airport_airspaces'
