SELECT doc_id, geometry ->> '$.type' AS geometry_type, lon AS rep_lon, lat AS rep_lat
FROM documents
WHERE feed = 'airspaces'
