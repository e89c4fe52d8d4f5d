SELECT
    airport.doc_id AS airport_id, other.doc_id AS obstacle_id, distance_km,
    other.elevation_m + other.height_m AS top_m,
    top_m - (airport.elevation_m + 20 * distance_km) AS excess_m
FROM stored_distances
WHERE other.feed = 'obstacles' AND distance_km < 5 AND excess_m > 0.001
