SELECT
    airport.doc_id AS airport_id,
    floor(distance_km)::INTEGER AS ring_km,
    count(*) AS obstacles,
    sum(count(*)) OVER (PARTITION BY airport_id ORDER BY ring_km)::BIGINT AS obstacles_within,
    max(other.height_m) AS max_height_m
FROM stored_distances
WHERE other.feed = 'obstacles' AND distance_km < 15
GROUP BY airport_id, ring_km
