SELECT doc_id, name AS msg_key, name, country, type, latitude, longitude, elevation, height
FROM obstacle_docs
