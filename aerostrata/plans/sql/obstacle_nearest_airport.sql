SELECT doc_id AS obstacle_id, nearest.airport_id, nearest.distance_km
FROM obstacle_docs
LEFT JOIN (
    SELECT other.doc_id, min({distance_km: distance_km, airport_id: airport.doc_id}) AS nearest
    FROM stored_distances
    WHERE other.feed = 'obstacles'
    GROUP BY other.doc_id
) USING (doc_id)
