SELECT airport.doc_id AS doc_id_a, other.doc_id AS doc_id_b, distance_km
FROM stored_distances
WHERE other.feed = 'airports' AND doc_id_a < doc_id_b AND distance_km < 50
