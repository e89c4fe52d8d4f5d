SELECT
    airport.doc_id AS airport_id,
    row_number() OVER (PARTITION BY airport_id ORDER BY distance_km, other.doc_id)::INT AS place,
    other.doc_id AS alternate_id,
    distance_km
FROM stored_distances
WHERE other.feed = 'airports' AND distance_km >= 1
QUALIFY place <= 3
