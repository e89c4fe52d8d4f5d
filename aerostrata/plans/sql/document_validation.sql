SELECT feed, doc_id, unnest(list_filter([
    if(coalesce(trim(name, ' '), '') = '', 'no_name', NULL),
    if(lat + lon IS NULL OR feed = 'airspaces' AND NOT is_located, 'no_position', NULL),
    if(feed != 'airspaces' AND lat + lon IS NOT NULL AND NOT is_located, 'out_of_range', NULL),
    if(feed != 'airspaces' AND lat = 0 AND lon = 0, 'zero_position', NULL),
    if(feed != 'airspaces' AND elevation_m IS NULL, 'no_elevation', NULL),
    if(feed = 'obstacles' AND coalesce(height_m, 0) <= 0, 'bad_height', NULL),
    if(feed = 'airspaces' AND lower_m + upper_m IS NULL, 'no_limits', NULL),
    if(lower_m > upper_m, 'inverted_limits', NULL)
], lambda reason: reason IS NOT NULL)) AS reason
FROM documents
