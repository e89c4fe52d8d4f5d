SELECT
    airport.doc_id AS airport_id,
    row_number() OVER (PARTITION BY airport_id ORDER BY other.height_m DESC, other.doc_id)::INTEGER
        AS place,
    other.doc_id AS obstacle_id,
    other.height_m,
    distance_km
FROM stored_distances
WHERE other.feed = 'obstacles' AND distance_km < 5 AND other.height_m IS NOT NULL
QUALIFY place <= 3
